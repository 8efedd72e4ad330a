"""Access to warehouse tables by name: the star schema, quarantine tables and derived tables."""

from abc import ABC, abstractmethod

from pyspark.sql import SparkSession

from listenhouse.sources.catalog_table import CatalogTable
from listenhouse.sources.files import Folder
from listenhouse.sources.folder_table import FolderTable
from listenhouse.sources.table import Table

CATALOG_SCHEME = "catalog:"


class Warehouse(ABC):
    """A collection of named tables. All job output, including checkpoints, is stored under `path`."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path)

    @abstractmethod
    def table(self, name: str) -> Table:
        """Return a handle to the named table, which may not exist yet."""

    @abstractmethod
    def table_names(self) -> list[str]:
        """List the names of existing tables."""

    def quarantine(self, name: str) -> Table:
        """Return the quarantine table for rows rejected from table `name`."""
        return self.table(f"rejected_{name}")


class FolderWarehouse(Warehouse):
    """A warehouse with one subdirectory per table. Supports concurrent writers."""

    def table(self, name: str) -> FolderTable:
        return FolderTable(self.spark, f"{self.path}/{name}")

    def table_names(self) -> list[str]:
        entry_names = Folder(self.spark, self.path).names()
        return sorted(name for name in entry_names if self.table(name).exists())

    def create_views(self) -> None:
        """Register each table's current snapshot as a temporary view with the same name."""
        for name in self.table_names():
            self.table(name).read_partitioned().createOrReplaceTempView(name)


class CatalogWarehouse(Warehouse):
    """A warehouse backed by an existing database in the Spark catalog."""

    def __init__(self, spark: SparkSession, database: str):
        super().__init__(
            spark, f"{spark.catalog.getDatabase(database).locationUri}/_listenhouse"
        )
        self.database = database

    def table(self, name: str) -> CatalogTable:
        return CatalogTable(
            self.spark, f"{self.database}.{name}", f"{self.path}/{name}"
        )

    def table_names(self) -> list[str]:
        tables = self.spark.catalog.listTables(self.database)
        return sorted(
            table.name for table in tables if table.tableType in ("MANAGED", "EXTERNAL")
        )


def open_warehouse(spark: SparkSession, location: str) -> Warehouse:
    """Open the warehouse at `location`: a directory path, or a database such as `catalog:core`."""
    if location.startswith(CATALOG_SCHEME):
        return CatalogWarehouse(spark, location.removeprefix(CATALOG_SCHEME))
    return FolderWarehouse(spark, location)
