"""A directory of input tables that the named queries run against."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from listenhouse import scratch
from listenhouse.entities import STAR, Entity
from listenhouse.operators import flatten
from listenhouse.session import parallel_map
from listenhouse.sources import landing
from listenhouse.sources.folder_table import FolderTable
from listenhouse.sources.staging import StagedFiles, read_staged
from listenhouse.sources.warehouse import FolderWarehouse


class Dataset:
    """Tables in one directory, each a Parquet file or directory named `<name>.parquet`.

    The directory may also be a live warehouse, whose tables are read at their current version.
    The dataset is read-only.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path)
        self.pages_path = self._export("history_pages")
        self.responses_path = self._export("history_responses")
        self.lookups_path = self._export("audio_features")

    def pages(self, fields: Iterable[str] = ()) -> DataFrame:
        return landing.read_pages(self.spark, self.pages_path, fields)

    def listens(self) -> DataFrame:
        return flatten.listens(self.pages(flatten.LISTEN_FIELDS))

    def artist_listens(self) -> DataFrame:
        return flatten.artist_listens(self.pages(flatten.ARTIST_LISTEN_FIELDS))

    def responses(self) -> DataFrame:
        return landing.read_responses(self.spark, self.responses_path)

    def lookups(self) -> DataFrame:
        return landing.read_lookups(self.spark, self.lookups_path)

    def staged_path(self, entity: Entity) -> str:
        return self._export(f"staged_{entity.name}s")

    def staged(self, entity: Entity) -> DataFrame:
        return read_staged(self.spark, self.staged_path(entity), entity)

    def staged_files(self, entities: Iterable[Entity] = STAR) -> StagedFiles:
        return StagedFiles(
            self.spark, {entity: self.staged_path(entity) for entity in entities}
        )

    def stored(self, entity: Entity) -> DataFrame:
        source = self._source(entity)
        if isinstance(source, FolderTable):
            return source.read()
        return self.spark.read.schema(entity.schema).parquet(source)

    def sandbox(self, *entities: Entity) -> FolderWarehouse:
        """Create a warehouse in scratch space with shallow clones of the entities' tables.

        The clones reference the original files, so no data is copied regardless of table size.
        """
        warehouse = FolderWarehouse(
            self.spark, scratch.new_folder(self.spark, "sandbox")
        )

        def clone_table(entity: Entity) -> None:
            warehouse.table(entity.table).create_over(self._source(entity))

        parallel_map(self.spark, clone_table, entities)
        return warehouse

    def copy_exports(self, warehouse: FolderWarehouse, *names: str) -> None:
        """Shallow-clone the named tables into `warehouse`, skipping any that already exist."""
        for name in names:
            if not warehouse.table(name).exists():
                warehouse.table(name).create_over(self._export(name))

    def _source(self, entity: Entity) -> str | FolderTable:
        table = FolderWarehouse(self.spark, self.path).table(entity.table)
        return table if table.exists() else self._export(entity.table)

    def _export(self, name: str) -> str:
        return f"{self.path}/{name}.parquet"
