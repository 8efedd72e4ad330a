"""Streaming jobs that read the files in a dataset folder and write to a temporary warehouse."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from listenhouse.entities import DIMENSIONS, PLAY, Entity
from listenhouse.operators.joins import union_all
from listenhouse.sources.dataset import Dataset
from listenhouse.streaming import tallies
from listenhouse.streaming.feeds import FileFeed
from listenhouse.streaming.loads import stream_loads
from listenhouse.streaming.running import RunningAggregateTable


def stream_load_plays(spark: SparkSession, folder: str) -> DataFrame:
    """Append new plays to the fact table as pages arrive and return the appended rows."""
    return _stream_and_get_appended(Dataset(spark, folder), [PLAY])[PLAY]


def stream_load_dimensions(spark: SparkSession, folder: str) -> DataFrame:
    """Append new albums, artists and tracks as pages arrive and list the appended records."""
    appended = _stream_and_get_appended(Dataset(spark, folder), DIMENSIONS)
    return union_all(df.select(*entity.labels()) for entity, df in appended.items())


def stream_latest_features(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain the latest audio features for each track as lookups arrive."""
    dataset = Dataset(spark, folder)
    return RunningAggregateTable(dataset.sandbox(), tallies.LATEST_FEATURES).run(
        FileFeed(dataset.lookups_path)
    )


def stream_listener_cursors(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain the high-water mark of each listener's ingested history."""
    dataset = Dataset(spark, folder)
    return RunningAggregateTable(dataset.sandbox(), tallies.LISTENER_CURSORS).run(
        FileFeed(dataset.pages_path)
    )


def stream_response_health(spark: SparkSession, folder: str) -> DataFrame:
    """Count valid, error and malformed responses per hour as they arrive."""
    dataset = Dataset(spark, folder)
    return RunningAggregateTable(dataset.sandbox(), tallies.RESPONSE_HEALTH).run(
        FileFeed(dataset.responses_path)
    )


def stream_hourly_listens(spark: SparkSession, folder: str) -> DataFrame:
    """Count distinct listens, listeners and tracks per event-time hour, including late plays."""
    dataset = Dataset(spark, folder)
    return RunningAggregateTable(dataset.sandbox(), tallies.HOURLY_LISTENS).run(
        FileFeed(dataset.pages_path)
    )


def stream_listening_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain listening sessions, extending and merging them when late plays arrive."""
    dataset = Dataset(spark, folder)
    return RunningAggregateTable(dataset.sandbox(), tallies.SESSIONS).run(
        FileFeed(dataset.pages_path)
    )


def _stream_and_get_appended(
    dataset: Dataset, entities: Sequence[Entity]
) -> dict[Entity, DataFrame]:
    warehouse = dataset.sandbox(*entities)
    tables = {entity: warehouse.table(entity.table) for entity in entities}
    initial_folders = {entity: table.folders() for entity, table in tables.items()}
    stream_loads(
        FileFeed(dataset.pages_path), dataset.lookups_path, warehouse, entities
    )
    return {
        entity: table.appended_since(initial_folders[entity])
        for entity, table in tables.items()
    }
