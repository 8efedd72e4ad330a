"""Query entry points that run each report on a dataset folder."""

from pyspark.sql import DataFrame, SparkSession

from listenhouse.entities import ALBUM, ARTIST, PLAY, TRACK
from listenhouse.reports import listening, plays, reissues
from listenhouse.sources.dataset import Dataset


def listening_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize each listener's history."""
    return listening.build_sessions(Dataset(spark, folder).listens())


def track_skip_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate how often each track is skipped."""
    dataset = Dataset(spark, folder)
    return listening.compute_skip_rates(dataset.listens(), dataset.lookups())


def track_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Count transitions between consecutive tracks."""
    return listening.count_transitions(Dataset(spark, folder).listens())


def listener_recaps(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise each listener's history."""
    return listening.build_recaps(Dataset(spark, folder).listens())


def monthly_top_tracks(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the ten most played tracks of each month."""
    dataset = Dataset(spark, folder)
    return plays.build_monthly_chart(dataset.stored(PLAY), dataset.stored(TRACK))


def artist_listening_time(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate plays and listening time by artist and year."""
    dataset = Dataset(spark, folder)
    return plays.aggregate_by_artist_year(
        dataset.stored(PLAY), dataset.stored(TRACK), dataset.stored(ARTIST)
    )


def play_calendar_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Count distinct plays, tracks, albums and artists by day, month, year and overall."""
    return plays.build_calendar_rollup(Dataset(spark, folder).stored(PLAY))


def daily_sound_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the mean mood features of each day's plays."""
    dataset = Dataset(spark, folder)
    return plays.build_sound_profile(dataset.stored(PLAY), dataset.stored(TRACK))


def release_decade_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Break down each month's plays by album release decade."""
    dataset = Dataset(spark, folder)
    return plays.compute_decade_mix(dataset.stored(PLAY), dataset.stored(ALBUM))


def group_reissued_tracks(spark: SparkSession, folder: str) -> DataFrame:
    """Map the track ids of a reissued recording to a canonical track id."""
    dataset = Dataset(spark, folder)
    return reissues.group_reissues(dataset.stored(PLAY), dataset.stored(TRACK))
