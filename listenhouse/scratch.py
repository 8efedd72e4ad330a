"""Scratch storage for intermediate results, shared by all executors."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from listenhouse.sizes import is_small
from listenhouse.sources.files import Folder

SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Scratch folders allocated by this process, in allocation order.
_scratch_folders: list[str] = []
# Scratch databases created by this process, keyed by folder.
_scratch_databases: dict[str, str] = {}


def new_folder(spark: SparkSession, purpose: str) -> str:
    """An unused path under `spark.checkpoint.dir`.

    Only a session on a single machine may leave that setting out; it gets a temporary folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="listenhouse-"))
        root = sc.getCheckpointDir()
    folder = f"{root.rstrip('/')}/{purpose}-{uuid.uuid4().hex}"
    _scratch_folders.append(folder)
    return folder


def new_database(spark: SparkSession, name: str) -> str:
    """Create an empty scratch database and return its name, adding a suffix if `name` is taken."""
    folder = new_folder(spark, name)
    if spark.catalog.databaseExists(name):
        name = f"{name}_{uuid.uuid4().hex}"
    spark.sql(
        "CREATE DATABASE IDENTIFIER({name}) LOCATION {folder}", name=name, folder=folder
    )
    _scratch_databases[folder] = name
    return name


@contextmanager
def cleared_afterwards(spark: SparkSession) -> Iterator[None]:
    """On exit, remove the scratch folders and databases this process created inside the block.

    DataFrames read those folders lazily, so all actions on them must run inside the block.
    """
    initial_count = len(_scratch_folders)
    try:
        yield
    finally:
        while len(_scratch_folders) > initial_count:
            folder = _scratch_folders.pop()
            if database := _scratch_databases.pop(folder, None):
                spark.sql("DROP DATABASE IDENTIFIER({name}) CASCADE", name=database)
            Folder(spark, folder).remove()


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write `rows` to a scratch folder and read them back.

    This truncates the lineage and survives executor loss. Unlike a checkpoint, it also gives the
    planner accurate size statistics and allows downstream column pruning.
    """
    return _write_and_read_back(rows, new_folder(rows.sparkSession, purpose))


@contextmanager
def temporary(rows: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """Materialize a large DataFrame for the duration of the block, deleting its folder on exit."""
    folder = new_folder(rows.sparkSession, purpose)
    try:
        yield _write_and_read_back(rows, folder)
    finally:
        Folder(rows.sparkSession, folder).remove()


@contextmanager
def shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files as each job ends, instead of waiting for garbage collection.

    A chain of materialized steps then needs only enough local disk for its largest step.
    """
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_CONF)
    spark.conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        if previous_value != "true":
            spark.conf.set(SHUFFLE_CLEANUP_CONF, previous_value)


def materialize_if_needed(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialize `rows` for reuse, unless they are small enough that recomputing is cheaper."""
    return rows if is_small(rows) else materialize(rows, purpose)


def _write_and_read_back(rows: DataFrame, folder: str) -> DataFrame:
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)
