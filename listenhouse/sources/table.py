"""The storage-independent interface for warehouse tables."""

import uuid
from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr
from pyspark.sql.types import StructField, StructType

from listenhouse import schemas
from listenhouse.sizes import is_small
from listenhouse.sources.files import Folder

# Maps the table's existing rows to the rows to write.
Transform = Callable[[DataFrame], DataFrame]
# Maps the previous attempt's output and any concurrently appended rows to the rows that
# still need to be written.
IncrementalTransform = Callable[[DataFrame, DataFrame], DataFrame]
# Maps each partition column to the SQL expression that derives it.
PartitionSpec = Mapping[str, str]
# Write metadata columns are stored with this prefix so they cannot collide with columns added later.
WRITE_METADATA_PREFIX = "_remark_"


class TableNotFoundError(LookupError):
    """Raised when a required table does not exist."""


@dataclass(frozen=True)
class WriteResult:
    """The output directory of a write, the rows read back from it, and the row count."""

    folder: str
    rows: DataFrame
    count: int


class Table(ABC):
    """A table that writes each change to a new directory under `path` and never deletes files.

    `remarks` names write metadata columns, such as the action applied to each row. They are
    returned with the written rows but are not part of the table schema.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._root = Folder(spark, path)
        self.path = self._root.path

    @abstractmethod
    def exists(self) -> bool:
        """Return whether the table exists. Reading a missing table raises `TableNotFoundError`."""

    @abstractmethod
    def schema(self) -> StructType:
        """Return the table schema."""

    @abstractmethod
    def properties(self) -> dict[str, Any]:
        """Return the table properties, such as which dates have been loaded."""

    @abstractmethod
    def folders(self) -> list[str]:
        """Return the table's active data directories."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the table as a DataFrame."""

    @abstractmethod
    def create(
        self,
        schema: StructType,
        df: DataFrame | None = None,
        layout: PartitionSpec | None = None,
    ) -> bool:
        """Create the table, populated from `df` if given. If it exists, do nothing and return False."""

    @abstractmethod
    def append(
        self,
        transform: Transform,
        remarks: Sequence[str] = (),
        incremental_transform: IncrementalTransform | None = None,
    ) -> WriteResult:
        """Apply `transform` to the existing rows and append the result, matching columns by name.

        Tables that detect concurrent appends use `incremental_transform`, if given, to avoid a full recompute.
        """

    @abstractmethod
    def rewrite(
        self,
        transform: Transform,
        remarks: Sequence[str] = (),
        layout: PartitionSpec | None = None,
    ) -> WriteResult:
        """Atomically replace all rows with the result of applying `transform` to them."""

    @abstractmethod
    def overwrite(self, df: DataFrame) -> DataFrame:
        """Atomically create or replace the table with `df`, and return the written rows."""

    @abstractmethod
    def add_columns(self, columns: Sequence[StructField]) -> list[str]:
        """Add any missing `columns` and return their names. No data files are rewritten."""

    @abstractmethod
    def set_properties(self, properties: Mapping[str, Any]) -> None:
        """Add or update table properties. Values must be JSON-serializable."""

    def consolidate(
        self,
        transform: Transform,
        remarks: Sequence[str] = (),
        layout: PartitionSpec | None = None,
    ) -> WriteResult:
        """Compact the table like `rewrite`, but allow concurrent appends to remain untransformed."""
        return self.rewrite(transform, remarks, layout)

    def unused_folders(self) -> list[str]:
        """List directories from superseded, failed or unfinished writes, for manual cleanup."""
        data_dir = self._root / "data"
        return sorted(
            {f"{data_dir.path}/{name}" for name in data_dir.names()}
            - set(self.folders())
        )

    def _bound(
        self, df: DataFrame, schema: StructType, remarks: Sequence[str] = ()
    ) -> DataFrame:
        write_schema = StructType(schema.fields + [df.schema[name] for name in remarks])
        return schemas.conform_to_schema(df, write_schema, f"rows for {self.path}")

    def _scan(
        self, folders: Sequence[str], schema: StructType, **options: bool
    ) -> DataFrame:
        if not folders:
            return schemas.empty_dataframe(self.spark, schema)
        return self.spark.read.options(**options).schema(schema).parquet(*folders)

    def _write(
        self, df: DataFrame, remarks: Sequence[str] = (), partitions: Sequence[str] = ()
    ) -> WriteResult:
        output_path = f"{self.path}/data/{uuid.uuid4().hex}"
        observation = Observation()
        output_df = df.withColumnsRenamed(
            {name: WRITE_METADATA_PREFIX + name for name in remarks}
        )
        writer = output_df.observe(observation, F.count("*").alias("rows")).write
        writer.options(**schemas.PLAIN_ENCODING).partitionBy(list(partitions)).parquet(
            output_path
        )
        written_df = self._scan([output_path], output_df.schema)
        written_df = written_df.withColumnsRenamed(
            {WRITE_METADATA_PREFIX + name: name for name in remarks}
        )
        return WriteResult(output_path, written_df, observation.get["rows"])


def with_partition_columns(df: DataFrame, layout: PartitionSpec) -> DataFrame:
    """Add the partition columns defined by `layout`."""
    return df.withColumns({name: expr(sql) for name, sql in layout.items()})


def repartition_for_write(df: DataFrame, layout: PartitionSpec) -> DataFrame:
    """Add partition columns and shuffle each output partition to one task, splitting oversized ones."""
    if not layout:
        return df
    df = with_partition_columns(df, layout)
    if is_small(df):
        # Rebalancing would coalesce small input into one task that writes the files sequentially.
        return df.repartition(df.sparkSession.sparkContext.defaultParallelism, *layout)
    return df.hint("rebalance", *layout)
