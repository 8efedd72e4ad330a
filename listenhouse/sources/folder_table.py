"""A table backed by Parquet directories, with atomic commits and no metastore."""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from listenhouse.sources.files import Folder, Manifest
from listenhouse.sources.table import (
    IncrementalTransform,
    Transform,
    PartitionSpec,
    TableNotFoundError,
    Table,
    WriteResult,
    repartition_for_write,
    with_partition_columns,
)

_FOLLOWED_FOLDERS_KEY = "followed_folders"


@dataclass(frozen=True)
class Version:
    """A table snapshot. Each directory in `folders` is partitioned by `layout`."""

    columns: dict[str, Any]
    folders: list[str] = field(default_factory=list)
    layout: dict[str, str] = field(default_factory=dict)
    properties: dict[str, Any] = field(default_factory=dict)

    @property
    def schema(self) -> StructType:
        return StructType.fromJson(self.columns)

    def extends(self, folders: list[str]) -> bool:
        """Return whether all data changes since the `folders` snapshot were appends."""
        return bool(folders) and self.folders[: len(folders)] == folders

    def without(self, folders: list[str]) -> "Version":
        """Return the increment appended after `folders`, assuming this version `extends` them."""
        return replace(self, folders=self.folders[len(folders) :])


class FolderTable(Table):
    """A table stored under `path`, with a manifest that tracks its active data directories.

    Uses optimistic concurrency control: if another writer commits during an `append` or `rewrite`,
    the change is recomputed against the latest version, so concurrent jobs are serializable.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self._manifest = Manifest(self._root)

    def exists(self) -> bool:
        return self._manifest.latest()[0] > 0

    def current(self) -> Version:
        """Return the current table version."""
        return next(self._attempts())[1]

    def schema(self) -> StructType:
        return self.current().schema

    def properties(self) -> dict[str, Any]:
        return self.current().properties

    def folders(self) -> list[str]:
        return self.current().folders

    def read(self, version: Version | None = None) -> DataFrame:
        """Read a snapshot at `version` (default: current), unaffected by later commits."""
        version = version or self.current()
        return self.read_partitioned(version).drop(*version.layout)

    def read_partitioned(self, version: Version | None = None) -> DataFrame:
        """Read the table with any partition columns included, to allow partition pruning."""
        version = version or self.current()
        if not version.layout:
            return self._scan(version.folders, version.schema)
        schema = with_partition_columns(
            self._scan([], version.schema), version.layout
        ).schema
        # Spark needs this option to read multiple partitioned directories in one scan.
        return self._scan(version.folders, schema, ignoreInvalidPartitionPaths=True)

    def appended_since(self, folders: list[str]) -> DataFrame:
        """Return the rows appended since the `folders` snapshot."""
        version = self.current()
        if folders and not version.extends(folders):
            raise ValueError(f"{self.path} has been rewritten since then")
        return self.read(version.without(folders))

    def create(
        self,
        schema: StructType,
        df: DataFrame | None = None,
        layout: PartitionSpec | None = None,
    ) -> bool:
        if self.exists():
            return False
        self._manifest.require_atomic_rename()
        version = Version(_serialize_schema(schema), [], dict(layout or {}))
        if df is not None:
            version.folders.append(
                self._store(self._bound(df, schema), version.layout).folder
            )
        return self._publish(1, version)

    def create_over(self, source: "str | FolderTable") -> bool:
        """Create the table as a shallow clone of another table or a Parquet path.

        No files are copied. Writes go to this table's own directory and never modify the source.
        """
        if isinstance(source, FolderTable):
            return self._publish(1, source.current())
        schema = self.spark.read.parquet(source).schema
        return self._publish(
            1, Version(_serialize_schema(schema), [Folder(self.spark, source).path])
        )

    def append(
        self,
        transform: Transform,
        remarks: Sequence[str] = (),
        incremental_transform: IncrementalTransform | None = None,
        properties: Mapping[str, Any] | None = None,
    ) -> WriteResult:
        """Append rows and set `properties` in the same commit.

        The input to `transform` includes the partition columns, to allow partition pruning.
        """
        result, previous_folders = None, []
        for version_number, base in self._attempts():
            if incremental_transform and base.extends(previous_folders):
                df = incremental_transform(
                    result.rows.drop(*base.layout),
                    self.read(base.without(previous_folders)),
                )
            else:
                df = transform(self.read_partitioned(base))
            result = self._store(
                self._bound(df, base.schema, remarks), base.layout, remarks
            )
            previous_folders = base.folders
            new_version = replace(
                base,
                folders=(
                    [*base.folders, result.folder] if result.count else base.folders
                ),
                properties={**base.properties, **(properties or {})},
            )
            if new_version == base or self._publish(version_number + 1, new_version):
                return result

    def rewrite(
        self,
        transform: Transform,
        remarks: Sequence[str] = (),
        layout: PartitionSpec | None = None,
    ) -> WriteResult:
        """Replace all rows, keeping the existing partitioning unless `layout` is given."""
        for version_number, base in self._attempts():
            new_layout = dict(base.layout if layout is None else layout)
            df = self._bound(transform(self.read(base)), base.schema, remarks)
            result = self._store(df, new_layout, remarks)
            if self._publish(
                version_number + 1,
                replace(base, folders=[result.folder], layout=new_layout),
            ):
                return result

    def consolidate(
        self,
        transform: Transform,
        remarks: Sequence[str] = (),
        layout: PartitionSpec | None = None,
        spared: int = 0,
    ) -> WriteResult:
        """Compact all but the first `spared` directories. Skipping any requires an unchanged layout.

        Concurrent appends are carried over, so loads never force the compaction to restart.
        """
        result, previous_folders, folders = None, [], []
        for version_number, base in self._attempts():
            new_layout = dict(base.layout if layout is None else layout)
            if base.extends(previous_folders):
                appended = base.without(previous_folders)
                can_reuse = base.layout == new_layout or not appended.folders
                folders += (
                    appended.folders
                    if can_reuse
                    else [self._store(self.read(appended), new_layout).folder]
                )
            else:
                df = transform(self.read(base.without(base.folders[:spared])))
                result = self._store(
                    self._bound(df, base.schema, remarks), new_layout, remarks
                )
                folders = [*base.folders[:spared], result.folder]
            previous_folders = base.folders
            if self._publish(
                version_number + 1, replace(base, folders=folders, layout=new_layout)
            ):
                return result

    def follow(self, source: "FolderTable", transform: Transform) -> DataFrame:
        """Refresh this table from `source` using a row-wise `transform`, and return its rows.

        The refresh is incremental as long as the source has only been appended to.
        """
        for version_number, content in self._manifest.attempts():
            upstream = source.current()
            base = Version(**content) if version_number else None
            processed_folders = base.properties[_FOLLOWED_FOLDERS_KEY] if base else None
            if processed_folders == upstream.folders:
                return self.read(base)
            is_incremental = upstream.extends(processed_folders)
            df = transform(
                source.read(
                    upstream.without(processed_folders) if is_incremental else upstream
                )
            )
            result = self._write(df.hint("rebalance"))
            folders = [*(base.folders if is_incremental else ()), result.folder]
            new_version = Version(
                _serialize_schema(df.schema),
                folders,
                {},
                {_FOLLOWED_FOLDERS_KEY: upstream.folders},
            )
            if self._publish(version_number + 1, new_version):
                return self.read(new_version)

    def overwrite(
        self, df: DataFrame, properties: Mapping[str, Any] | None = None
    ) -> DataFrame:
        """Replace the table's data, schema and properties, and return the written rows."""
        result = self._write(df)
        new_version = Version(
            _serialize_schema(df.schema), [result.folder], {}, dict(properties or {})
        )
        for version_number, _ in self._manifest.attempts():
            if self._publish(version_number + 1, new_version):
                return result.rows

    def add_columns(self, columns: Sequence[StructField]) -> list[str]:
        for version_number, base in self._attempts():
            new_columns = [
                column for column in columns if column.name not in base.schema.names
            ]
            new_version = replace(
                base,
                columns=_serialize_schema(StructType(base.schema.fields + new_columns)),
            )
            if not new_columns or self._publish(version_number + 1, new_version):
                return [column.name for column in new_columns]

    def set_properties(self, properties: Mapping[str, Any]) -> None:
        for version_number, base in self._attempts():
            new_version = replace(base, properties={**base.properties, **properties})
            if new_version == base or self._publish(version_number + 1, new_version):
                return

    def _store(
        self, df: DataFrame, layout: PartitionSpec, remarks: Sequence[str] = ()
    ) -> WriteResult:
        return self._write(
            repartition_for_write(df, layout), remarks, partitions=list(layout)
        )

    def _attempts(self) -> Iterator[tuple[int, Version]]:
        for version_number, content in self._manifest.attempts():
            if not version_number:
                raise TableNotFoundError(f"there is no table at {self.path}")
            yield version_number, Version(**content)

    def _publish(self, version_number: int, version: Version) -> bool:
        return self._manifest.publish(version_number, asdict(version))


def _serialize_schema(schema: StructType) -> dict[str, Any]:
    return schema.toNullable().jsonValue()
