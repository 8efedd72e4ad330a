"""Approximate queries that run on a dataset folder. Sketches are written to scratch storage."""

from pyspark.sql import DataFrame, SparkSession

from listenhouse.entities import PLAY, TRACK
from listenhouse.sketches import estimates
from listenhouse.sketches.screening import IdBloomFilter
from listenhouse.sources.dataset import Dataset


def screen_new_plays(spark: SparkSession, folder: str) -> DataFrame:
    """Use a Bloom filter of stored ids to identify staged plays that are definitely new."""
    dataset = Dataset(spark, folder)
    return IdBloomFilter(dataset.sandbox(PLAY), PLAY).screen(dataset.staged(PLAY))


def approx_artist_audience(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate how many listeners each artist has."""
    return estimates.estimate_artist_audience(
        Dataset(spark, folder).pages(estimates.AUDIENCE_FIELDS)
    )


def approx_rolling_track_variety(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct tracks per day and over a 28-day rolling window."""
    dataset = Dataset(spark, folder)
    sketch_table = dataset.sandbox().table("daily_tracks")
    return estimates.estimate_rolling_variety(
        estimates.update_daily_track_sketches(sketch_table, dataset.stored(PLAY))
    )


def approx_frequent_tracks(spark: SparkSession, folder: str) -> DataFrame:
    """Find tracks that account for at least 0.5% of the fact table's rows."""
    return estimates.find_frequent_tracks(Dataset(spark, folder).stored(PLAY))


def approx_feature_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate monthly quantiles of tempo, energy and valence."""
    dataset = Dataset(spark, folder)
    return estimates.estimate_feature_quantiles(
        dataset.stored(PLAY), dataset.stored(TRACK)
    )
