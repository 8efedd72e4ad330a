"""Audit queries that run on a dataset folder. Any writes go to scratch space."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listenhouse.audits import features, staged, stored
from listenhouse.entities import ALBUM, DIMENSIONS, PLAY, STAR, TRACK
from listenhouse.operators.flatten import LISTEN_FIELDS
from listenhouse.operators.joins import union_all
from listenhouse.sources.dataset import Dataset


def normalize_release_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each staged release date string and flag those that cannot be loaded."""
    return staged.profile_release_dates(Dataset(spark, folder).staged(ALBUM))


def parse_play_times(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each staged play timestamp string and flag those that cannot be loaded."""
    return staged.profile_play_times(Dataset(spark, folder).staged(PLAY))


def distinct_staged_tracks(spark: SparkSession, folder: str) -> DataFrame:
    """List the distinct versions of each staged track."""
    return staged.distinct_records(Dataset(spark, folder).staged(TRACK))


def one_album_per_id(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate staged albums, keeping the record that sorts first for each id."""
    return staged.min_record_per_id(ALBUM, Dataset(spark, folder).staged(ALBUM))


def match_staged_to_stored(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each staged id is already stored and whether its records conflict."""
    dataset = Dataset(spark, folder)
    staged_files = dataset.staged_files()
    return union_all(
        staged.match_to_stored(
            entity, staged_files.read(entity), dataset.stored(entity)
        )
        for entity in STAR
    )


def preview_load(spark: SparkSession, folder: str) -> DataFrame:
    """Count the records that each of the four loads would reject, skip and append."""
    dataset = Dataset(spark, folder)
    staged_files = dataset.staged_files()
    return union_all(
        staged.count_load_outcomes(
            entity, staged_files.read(entity), dataset.stored(entity)
        )
        for entity in STAR
    )


def check_staged_days(spark: SparkSession, folder: str) -> DataFrame:
    """Check that each staged day has all four entities and every id its plays reference."""
    staged_files = Dataset(spark, folder).staged_files()
    return staged.audit_staged_days(
        {entity: staged_files.read(entity) for entity in STAR}
    )


def ignored_dimension_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Report dimension changes that insert-only loads ignore because the id already exists."""
    dataset = Dataset(spark, folder)
    staged_files = dataset.staged_files(DIMENSIONS)
    return staged.find_ignored_changes(
        {entity: staged_files.read(entity) for entity in DIMENSIONS},
        {entity: dataset.stored(entity) for entity in DIMENSIONS},
    )


def find_duplicate_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate ids in each of the four tables."""
    dataset = Dataset(spark, folder)
    return union_all(
        stored.duplicate_ids(entity, dataset.stored(entity)) for entity in STAR
    )


def find_orphan_plays(spark: SparkSession, folder: str) -> DataFrame:
    """Find track, album and artist ids referenced by plays but missing from their dimension."""
    dataset = Dataset(spark, folder)
    plays = dataset.stored(PLAY)
    return union_all(
        stored.find_orphan_keys(plays, entity, dataset.stored(entity))
        for entity in DIMENSIONS
    )


def find_respelled_plays(spark: SparkSession, folder: str) -> DataFrame:
    """Find plays stored under multiple ids because their timestamp formats differ."""
    return stored.find_timestamp_format_duplicates(Dataset(spark, folder).stored(PLAY))


def validate_audio_features(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine lookups with out-of-range feature values and list those values."""
    dataset = Dataset(spark, folder)
    warehouse = dataset.sandbox()
    return features.write_validated_lookups(
        dataset.lookups(), warehouse.table("lookups"), warehouse.quarantine("lookups")
    )


def feature_lookup_worklist(spark: SparkSession, folder: str) -> DataFrame:
    """List the distinct tracks that still need a feature lookup."""
    dataset = Dataset(spark, folder)
    pages = dataset.pages(features.WORKLIST_FIELDS)
    return features.find_pending_lookups(
        pages, dataset.stored(TRACK), dataset.lookups()
    )


def backfill_change_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count the stored feature values that a backfill would fill, change or erase."""
    dataset = Dataset(spark, folder)
    return features.count_backfill_changes(dataset.stored(TRACK), dataset.lookups())
