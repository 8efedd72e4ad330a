"""Staged data, written by the extract and read by the load jobs."""

import uuid
from collections.abc import Collection, Mapping
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from listenhouse import schemas
from listenhouse.entities import Entity
from listenhouse.functions.times import is_in_dates
from listenhouse.session import parallel_map
from listenhouse.sources.files import Folder, Manifest
from listenhouse.sources.uniform import read_with_schema_check


def read_staged(
    spark: SparkSession, path: str, entity: Entity, dated: bool = True
) -> DataFrame:
    """Read a staged Parquet file or directory and conform it to the entity's declared schema.

    Raises `SchemaMismatchError` if any file has missing or unexpected columns. If `dated` is False,
    `load_date` is optional, but must be present in either all files or none.
    """
    df = read_with_schema_check(spark, str(path))
    if dated:
        schemas.require_columns(df.columns, entity.staged_schema.names, str(path))
    return entity.bind_staged(df)


class StagingArea:
    """Staged Parquet data under `path`, with one directory per entity and load date.

    Each date is written to new directories and then committed atomically for all entities, so a
    load never sees a partial write or loses a partition while reading it.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._root = Folder(spark, path)
        self._manifest = Manifest(self._root)

    def stage(
        self, entity_dfs: Mapping[Entity, DataFrame], days: Collection[date] = ()
    ) -> "Delivery":
        """Overwrite each given entity's partitions for `days` and all dates found in `entity_dfs`.

        Other partitions are unchanged. An overwritten partition with no new rows becomes empty.
        """
        self._manifest.require_atomic_rename()
        run_dir = f"run=r{uuid.uuid4().hex}"

        def write_entity(entity: Entity) -> dict[str, str]:
            folder = self._root / f"{entity.name}/{run_dir}"
            writer = entity.bind_staged(entity_dfs[entity]).write.options(
                **schemas.PLAIN_ENCODING
            )
            writer.partitionBy("load_date").parquet(folder.path)
            partitions = (
                name.split("=")
                for name in folder.names()
                if name.startswith("load_date=")
            )
            return {day: run_dir for _, day in partitions}

        written_partitions = dict(
            zip(entity_dfs, parallel_map(self.spark, write_entity, entity_dfs))
        )
        replaced_keys = {day.isoformat() for day in days}.union(
            *written_partitions.values()
        )
        replaced_days = sorted(map(date.fromisoformat, replaced_keys))
        for version_number, runs in self._manifest.attempts():
            for entity, new_runs in written_partitions.items():
                existing_runs = runs.get(entity.name, {})
                runs[entity.name] = {
                    d: r for d, r in existing_runs.items() if d not in replaced_keys
                } | new_runs
            if self._manifest.publish(version_number + 1, runs):
                delivery_runs = {
                    entity.name: new_runs
                    for entity, new_runs in written_partitions.items()
                }
                return Delivery(
                    replaced_days,
                    StagedDays(self.spark, self._root.path, delivery_runs),
                )

    def snapshot(self) -> "StagedDays":
        """Return a snapshot of the currently staged data for all entities."""
        return StagedDays(self.spark, self._root.path, self._manifest.latest()[1])

    def unused_folders(self) -> list[str]:
        """List run directories with no active partitions, for manual cleanup."""
        return sorted(
            f"{self._root.path}/{entity_name}/{run_dir}"
            for entity_name, active_runs in self._manifest.latest()[1].items()
            for run_dir in set((self._root / entity_name).names())
            - set(active_runs.values())
        )


class StagedDays:
    """A point-in-time snapshot of the staging area."""

    def __init__(
        self, spark: SparkSession, path: str, runs: Mapping[str, Mapping[str, str]]
    ):
        self.spark = spark
        self._path = path
        self._runs = runs

    def days(self, entity: Entity) -> dict[date, str]:
        """Map each load date with rows to its run directory, which changes when it is restaged."""
        runs = self._runs.get(entity.name, {})
        return {date.fromisoformat(day): run_dir for day, run_dir in runs.items()}

    def latest_day(self) -> date | None:
        """Return the latest load date with rows for any entity."""
        days = (date.fromisoformat(day) for runs in self._runs.values() for day in runs)
        return max(days, default=None)

    def read(self, entity: Entity, days: Collection[date] | None = None) -> DataFrame:
        """Read the partitions for `days` (default: all) without listing any others."""
        base_path = f"{self._path}/{entity.name}"
        partition_paths = [
            f"{base_path}/{run_dir}/load_date={day.isoformat()}"
            for day, run_dir in self.days(entity).items()
            if days is None or day in days
        ]
        if not partition_paths:
            return schemas.empty_dataframe(self.spark, entity.staged_schema)
        reader = self.spark.read.schema(entity.staged_schema).option(
            "basePath", base_path
        )
        return reader.parquet(*partition_paths).drop("run")


class Delivery(NamedTuple):
    """The `days` overwritten and `frames` written by one staging run, unaffected by later runs."""

    days: list[date]
    frames: StagedDays


class StagedFiles:
    """Externally staged data: one Parquet path per entity, with a `load_date` column."""

    def __init__(self, spark: SparkSession, paths: Mapping[Entity, str]):
        self.spark = spark
        dfs = parallel_map(
            spark, lambda entity: read_staged(spark, paths[entity], entity), paths
        )
        self._frames = dict(zip(paths, dfs))

    def days(self, entity: Entity) -> dict[date, str]:
        """Map each load date in the data to a checksum of its rows."""
        df = self._frames[entity].filter(col("load_date").isNotNull())
        checksum = F.sum(xxhash64(*df.columns).cast("decimal(20)")).cast("string")
        return dict(df.groupBy("load_date").agg(checksum).collect())

    def latest_day(self) -> date | None:
        """Return the latest load date with rows for any entity."""
        days = parallel_map(
            self.spark,
            lambda df: df.agg(F.max("load_date")).first()[0],
            self._frames.values(),
        )
        return max(filter(None, days), default=None)

    def read(self, entity: Entity, days: Collection[date] | None = None) -> DataFrame:
        """Read the rows for `days` (default: all)."""
        df = self._frames[entity]
        return df if days is None else df.filter(is_in_dates(col("load_date"), days))


StagedSource = StagedDays | StagedFiles
