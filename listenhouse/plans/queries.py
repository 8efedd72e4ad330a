"""Entry points that run each write job against a dataset folder in a sandbox.

Each query writes to a new staging area or warehouse in scratch space and returns results read
back from it. The source dataset is never modified.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit

from listenhouse import scratch
from listenhouse.entities import ALBUM, ARTIST, DIMENSIONS, PLAY, STAR, TRACK, Entity
from listenhouse.operators import flatten
from listenhouse.operators.dedupe import count_copies
from listenhouse.operators.incremental import prefilter_stored_keys
from listenhouse.operators.joins import join_null_safe, union_all
from listenhouse.plans import (
    backfill,
    derived,
    erasure,
    extract,
    ingest,
    load,
    maintain,
    restore,
    runs,
    setup,
)
from listenhouse.schemas import FEATURES
from listenhouse.sources import landing
from listenhouse.sources.dataset import Dataset
from listenhouse.sources.staging import StagedDays, StagingArea
from listenhouse.sources.warehouse import CatalogWarehouse


def create_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Create the four tables, populate them with the stored rows and profile their columns."""
    dataset = Dataset(spark, folder)
    warehouse = dataset.sandbox()
    setup.create_tables(warehouse, {entity: dataset.stored(entity) for entity in STAR})
    return setup.describe_tables(warehouse, [entity.table for entity in STAR])


def read_history_json(spark: SparkSession, folder: str) -> DataFrame:
    """Decode the JSON responses into flat play records, quarantining malformed responses."""
    return ingest.flatten_play_records(
        landing.read_pages(spark, _decode_dataset_responses(Dataset(spark, folder)))
    )


def load_history_json(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the JSON responses into all four tables and return the appended records."""
    dataset = Dataset(spark, folder)
    return _extract_and_load(dataset, _decode_dataset_responses(dataset))


def extract_and_stage(spark: SparkSession, folder: str) -> DataFrame:
    """Stage all four entities and count rows and distinct ids per entity and load date."""
    staged = _extract_entities(Dataset(spark, folder), STAR)
    ids = union_all(
        staged.read(entity).select(
            lit(entity.name).alias("frame"), "load_date", col(entity.id).alias("id")
        )
        for entity in STAR
    )
    return ids.groupBy("frame", "load_date").agg(
        count("*").alias("row_count"), count_distinct("id").alias("id_count")
    )


def extract_albums(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the album of every played item."""
    return _extract_entities(Dataset(spark, folder), [ALBUM]).read(ALBUM)


def extract_artists(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the first album artist of every played item."""
    return _extract_entities(Dataset(spark, folder), [ARTIST]).read(ARTIST)


def extract_tracks(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the track of every played item, with its current audio features."""
    return _extract_entities(Dataset(spark, folder), [TRACK]).read(TRACK)


def extract_plays(spark: SparkSession, folder: str) -> DataFrame:
    """Stage one play per played item, with its hashed key."""
    return _extract_entities(Dataset(spark, folder), [PLAY]).read(PLAY)


def restage_day(spark: SparkSession, folder: str) -> DataFrame:
    """Re-extract plays for the latest staged day and return all staged plays."""
    dataset = Dataset(spark, folder)
    path = scratch.new_folder(spark, "staging")
    staging = StagingArea(spark, path)
    days = staging.stage({PLAY: dataset.staged(PLAY)}).days
    extract.extract(
        spark, dataset.pages_path, dataset.lookups_path, path, [PLAY], days[-1:]
    )
    return staging.snapshot().read(PLAY)


def backfill_track_features(spark: SparkSession, folder: str) -> DataFrame:
    """Write every stored track with its current audio features to a development table."""
    dataset = Dataset(spark, folder)
    core = dataset.sandbox(TRACK)
    development = dataset.sandbox()
    return backfill.backfill(
        core.table(TRACK.table), dataset.lookups(), development.table(TRACK.table)
    )


def fill_missing_features(spark: SparkSession, folder: str) -> DataFrame:
    """Fill the null audio features of stored tracks in place."""
    dataset = Dataset(spark, folder)
    return backfill.fill_null_features(
        dataset.sandbox(TRACK).table(TRACK.table), dataset.lookups()
    ).rows


def load_albums(spark: SparkSession, folder: str) -> DataFrame:
    """Append new staged albums, expanding partial release dates to full dates."""
    return _load_entity(Dataset(spark, folder), ALBUM)


def load_artists(spark: SparkSession, folder: str) -> DataFrame:
    """Append new staged artists."""
    return _load_entity(Dataset(spark, folder), ARTIST)


def load_tracks(spark: SparkSession, folder: str) -> DataFrame:
    """Append new staged tracks."""
    return _load_entity(Dataset(spark, folder), TRACK)


def load_plays(spark: SparkSession, folder: str) -> DataFrame:
    """Append new staged plays, parsing their timestamps."""
    return _load_entity(Dataset(spark, folder), PLAY)


def recover_rejected_plays(spark: SparkSession, folder: str) -> DataFrame:
    """Load the staged plays, then recover rejected plays using lenient timestamp parsing."""
    dataset = Dataset(spark, folder)
    warehouse = dataset.sandbox(PLAY)
    load.load_path(PLAY, dataset.staged_path(PLAY), warehouse)
    return load.recover_plays(warehouse).rows.drop("load_date")


def load_plays_per_listener(spark: SparkSession, folder: str) -> DataFrame:
    """Build the fact table whose key includes the listener."""
    dataset = Dataset(spark, folder)
    result = load.load_listener_plays(
        dataset.pages(flatten.LISTEN_FIELDS), dataset.sandbox()
    )
    return result.rows.drop("load_date")


def run_extract_and_load(spark: SparkSession, folder: str) -> DataFrame:
    """Run the main pipeline from pages to all four tables and return the appended records."""
    dataset = Dataset(spark, folder)
    return _extract_and_load(dataset, dataset.pages_path)


def load_one_staged_day(spark: SparkSession, folder: str) -> DataFrame:
    """Load the latest staged day into all four tables and return the appended records."""
    dataset = Dataset(spark, folder)
    return (
        runs.load_day(dataset.staged_files(), dataset.sandbox(*STAR))
        .records()
        .drop("load_date")
    )


def catch_up_staged_days(spark: SparkSession, folder: str) -> DataFrame:
    """Load the backlog of staged days and return the appended records with their load dates."""
    dataset = Dataset(spark, folder)
    return runs.catch_up(dataset.staged_files(), dataset.sandbox(*STAR)).records()


def run_catalog_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Run the four loads and the backfill on catalog tables and return new and refreshed ids."""
    dataset = Dataset(spark, folder)
    databases = (scratch.new_database(spark, name) for name in ("core", "development"))
    core, development = (CatalogWarehouse(spark, name) for name in databases)
    setup.create_tables(core, {entity: dataset.stored(entity) for entity in STAR})
    paths = {entity: dataset.staged_path(entity) for entity in STAR}
    report = runs.load_and_backfill(paths, dataset.lookups(), core, development)

    def label_records(database: str, entity: Entity, df: DataFrame) -> DataFrame:
        table_name = lit(f"{database}.{entity.table}").alias("table_name")
        return df.withColumnRenamed(entity.id, "record_id").select(table_name, "*")

    refreshed = development.table(TRACK.table).read().select(TRACK.id, *FEATURES)
    outputs = [label_records("development", TRACK, count_copies(refreshed))]
    for entity, result in report.appended.items():
        id_counts = count_copies(
            prefilter_stored_keys(
                result.rows, core.table(entity.table).read(), entity.key
            )
        )
        outputs.append(
            label_records(
                "core",
                entity,
                join_null_safe(id_counts, result.rows, entity.key, "semi"),
            )
        )
    return union_all(outputs).select("table_name", "record_id", "copies", *FEATURES)


def restore_missing_dimensions(spark: SparkSession, folder: str) -> DataFrame:
    """Append albums, artists and tracks referenced by plays but missing from the dimensions."""
    dataset = Dataset(spark, folder)
    staged = dataset.staged_files(DIMENSIONS)
    return restore.restore_dimensions(
        staged, dataset.pages_path, dataset.lookups(), dataset.sandbox(*STAR)
    )


def erase_listeners(
    spark: SparkSession, folder: str, listeners: Collection[int] | None = None
) -> DataFrame:
    """Erase the history of `listeners` (the most active one by default) and count deleted rows."""
    dataset = Dataset(spark, folder)
    warehouse = dataset.sandbox(PLAY)
    dataset.copy_exports(
        warehouse, erasure.PAGES, erasure.RESPONSES, erasure.STAGED_PLAYS
    )
    listener_ids = (
        erasure.find_most_active_listener(dataset.pages())
        if listeners is None
        else listeners
    )
    return erasure.erase(listener_ids, warehouse)


def upsert_tracks(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the latest staged record for each track into the track table."""
    dataset = Dataset(spark, folder)
    return maintain.upsert(
        TRACK, dataset.staged(TRACK), dataset.sandbox(TRACK).table(TRACK.table)
    ).rows


def compact_plays(spark: SparkSession, folder: str) -> DataFrame:
    """Compact the fact table and count retained and removed rows per play date."""
    compacted = maintain.compact_plays(
        Dataset(spark, folder).sandbox(PLAY).table(PLAY.table)
    ).rows
    return compacted.groupBy("play_date").agg(
        count("*").alias("plays"), F.sum("removed_rows").alias("removed_rows")
    )


def compact_dimensions(spark: SparkSession, folder: str) -> DataFrame:
    """Compact the three dimensions and return the retained name and removed row count per id."""
    results = maintain.compact(Dataset(spark, folder).sandbox(*DIMENSIONS), DIMENSIONS)
    return union_all(
        result.rows.select(*entity.labels(), "name", "removed_rows")
        for entity, result in results.items()
    )


def album_artist_credits(spark: SparkSession, folder: str) -> DataFrame:
    """Write the bridge table of albums and all their credited artists."""
    dataset = Dataset(spark, folder)
    return derived.write_album_credits(dataset.pages_path, dataset.sandbox())


def track_popularity_history(spark: SparkSession, folder: str) -> DataFrame:
    """Write each track's popularity history as validity intervals."""
    dataset = Dataset(spark, folder)
    return derived.write_popularity_history(dataset.pages_path, dataset.sandbox())


def build_play_mart(spark: SparkSession, folder: str) -> DataFrame:
    """Write a denormalized table of plays with their track, album and artist attributes."""
    return derived.write_play_mart(Dataset(spark, folder).sandbox(*STAR))


def _decode_dataset_responses(dataset: Dataset) -> str:
    path = scratch.new_folder(dataset.spark, "decoded")
    return ingest.decode_to_pages(
        dataset.responses(), path, dataset.sandbox().quarantine("responses")
    )


def _extract_entities(dataset: Dataset, entities: Sequence[Entity]) -> StagedDays:
    path = scratch.new_folder(dataset.spark, "staging")
    return extract.extract(
        dataset.spark, dataset.pages_path, dataset.lookups_path, path, entities
    ).frames


def _load_entity(dataset: Dataset, entity: Entity) -> DataFrame:
    result = load.load_path(
        entity, dataset.staged_path(entity), dataset.sandbox(entity)
    )
    return result.rows.drop("load_date")


def _extract_and_load(dataset: Dataset, pages_path: str) -> DataFrame:
    staging_path = scratch.new_folder(dataset.spark, "staging")
    report = runs.extract_and_load(
        pages_path, dataset.lookups_path, staging_path, dataset.sandbox(*STAR)
    )
    return report.records().drop("load_date")
