"""Read landing files as streams and process each micro-batch with a callback."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from listenhouse.sources.files import Folder

# State grows with the history, so use RocksDB to keep it on executor disk rather than on the heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_START_LOCK = Lock()


@dataclass(frozen=True)
class FileFeed:
    """A streaming Parquet file source and its trigger settings.

    Without an `interval`, such as "5 minutes", the query processes all available files and stops.
    """

    path: str
    files_per_batch: int = 10_000
    interval: str | None = None

    def read(self, spark: SparkSession, schema: StructType) -> DataFrame:
        """Read the landing files as a streaming DataFrame with the given schema."""
        folder = Folder(spark, self.path)
        parent, name = folder.path.rsplit("/", 1)
        # The file source requires a directory or glob, so pass a single file as a glob.
        path = f"{parent}/{{{name}}}" if folder.is_file() else folder.path
        reader = spark.readStream.schema(schema).option(
            "maxFilesPerTrigger", self.files_per_batch
        )
        # By default, Spark skips files more than a week older than the newest one.
        return reader.option("maxFileAge", "36500d").parquet(path)

    def start(
        self,
        df: DataFrame,
        process_batch: Callable[[DataFrame, int], None],
        checkpoint_path: str,
    ) -> StreamingQuery:
        """Run `process_batch` on each micro-batch of `df`, resuming from `checkpoint_path`.

        An interrupted micro-batch is replayed with the same batch ID and rows.
        """
        trigger_options = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = df.writeStream.foreachBatch(process_batch).option(
            "checkpointLocation", checkpoint_path
        )
        with _START_LOCK, _state_store_defaults(df.sparkSession):
            return writer.outputMode("update").trigger(**trigger_options).start()


def deduplicate_stream(df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the first micro-batch that contains it, however late.

    Streaming `dropDuplicates` shuffles every duplicate of a row to one task. Using an aggregate
    lets each task combine its own duplicates before the shuffle.
    """
    batch_time = current_timestamp()
    grouped = df.withColumn("_batch", batch_time).groupBy(*df.columns)
    is_new = F.min("_batch") == F.max("_batch")
    return grouped.agg(is_new.alias("_is_new")).filter("_is_new").drop("_is_new")


@contextmanager
def _state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store configs, which a query copies at startup."""
    unset_keys = [key for key in _STATE_SETTINGS if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, _STATE_SETTINGS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
