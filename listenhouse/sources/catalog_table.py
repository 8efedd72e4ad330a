"""Spark catalog tables, such as `core.dim_albums`, which other tools can query by name."""

import json
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from listenhouse import schemas
from listenhouse.sources.files import Folder
from listenhouse.sources.table import (
    IncrementalTransform,
    Transform,
    PartitionSpec,
    TableNotFoundError,
    Table,
    WriteResult,
    repartition_for_write,
)

_PROPERTY_PREFIX = "listenhouse."


class CatalogTable(Table):
    """A table registered in the catalog as `name`. Replacement data is written under `path`.

    Appends are plain inserts, so they work with any table format and inherit its atomicity.
    There is no concurrency control, so each table must have a single writer at a time.
    Rewrites point the table location at a new folder and require unpartitioned, unbucketed Parquet.
    `layout` only clusters rows into files, since partitioning would add a column to the table.
    """

    def __init__(self, spark: SparkSession, name: str, path: str):
        super().__init__(spark, path)
        self.name = name

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self.name)

    def schema(self) -> StructType:
        return self.read().schema

    def properties(self) -> dict[str, Any]:
        return {
            key.removeprefix(_PROPERTY_PREFIX): json.loads(value)
            for key, value in self._sql(
                "SHOW TBLPROPERTIES IDENTIFIER({table})"
            ).collect()
            if key.startswith(_PROPERTY_PREFIX)
        }

    def folders(self) -> list[str]:
        return [Folder(self.spark, self._description()["location"]).path]

    def read(self) -> DataFrame:
        # Refresh so that the session does not reuse a stale cached file listing.
        self._sql("REFRESH TABLE IDENTIFIER({table})")
        return self.spark.table(self.name)

    def create(
        self,
        schema: StructType,
        df: DataFrame | None = None,
        layout: PartitionSpec | None = None,
    ) -> bool:
        if self.exists():
            return False
        initial_df = (
            schemas.empty_dataframe(self.spark, schema)
            if df is None
            else self._bound(df, schema)
        )
        result = self._write(
            repartition_for_write(initial_df, layout or {}), list(layout or {})
        )
        self.spark.catalog.createTable(self.name, result.folder, "parquet", schema)
        return True

    def append(
        self,
        transform: Transform,
        remarks: Sequence[str] = (),
        incremental_transform: IncrementalTransform | None = None,
    ) -> WriteResult:
        existing_df = self.read()
        result = self._write(
            self._bound(transform(existing_df), existing_df.schema, remarks), remarks
        )
        if result.count:
            result.rows.drop(*remarks).write.insertInto(self.name)
        return result

    def rewrite(
        self,
        transform: Transform,
        remarks: Sequence[str] = (),
        layout: PartitionSpec | None = None,
    ) -> WriteResult:
        metadata = self._description()
        has_flat_layout = not metadata.keys() & {"partition_columns", "bucket_columns"}
        if metadata["provider"].lower() != "parquet" or not has_flat_layout:
            raise ValueError(
                f"{self.name} is not a plain Parquet table, so it cannot be replaced"
            )
        existing_df = self.read()
        updated_df = self._bound(transform(existing_df), existing_df.schema, remarks)
        result = self._write(
            repartition_for_write(updated_df, layout or {}), [*remarks, *(layout or {})]
        )
        self._sql(
            "ALTER TABLE IDENTIFIER({table}) SET LOCATION {folder}",
            folder=result.folder,
        )
        return result

    def overwrite(self, df: DataFrame) -> DataFrame:
        """Overwrite the table with `df` and return the new contents. Columns must not change."""
        return (
            self.read()
            if self.create(df.schema, df)
            else self.rewrite(lambda _: df).rows
        )

    def add_columns(self, columns: Sequence[StructField]) -> list[str]:
        existing_names = self.schema().names
        new_columns = StructType(
            [column for column in columns if column.name not in existing_names]
        )
        if new_columns.fields:
            self._sql(
                f"ALTER TABLE IDENTIFIER({{table}}) ADD COLUMNS ({new_columns.toDDL()})"
            )
        return new_columns.names

    def set_properties(self, properties: Mapping[str, Any]) -> None:
        for key, value in properties.items():
            self._sql(
                "ALTER TABLE IDENTIFIER({table}) SET TBLPROPERTIES ({key} = {value})",
                key=_PROPERTY_PREFIX + key,
                value=json.dumps(value),
            )

    def _description(self) -> dict[str, Any]:
        return json.loads(
            self._sql("DESCRIBE EXTENDED IDENTIFIER({table}) AS JSON").first()[0]
        )

    def _sql(self, statement: str, **params: str) -> DataFrame:
        if not self.exists():
            raise TableNotFoundError(f"there is no table {self.name}")
        return self.spark.sql(statement, table=self.name, **params)
