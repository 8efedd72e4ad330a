"""An aggregate table that is updated incrementally by a streaming query."""

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from listenhouse import schemas
from listenhouse.sizes import estimated_bytes
from listenhouse.sources import landing
from listenhouse.sources.folder_table import FolderTable
from listenhouse.sources.warehouse import Warehouse
from listenhouse.streaming.feeds import FileFeed

# Number of folders that may accumulate after the base folder before compaction is considered.
MERGE_EVERY = 16
# A folder is rewritten only once the newer folders add up to this fraction of its size.
COMPACTION_RATIO = 0.25
_LAST_BATCH_KEY = "last_batch"


@dataclass(frozen=True)
class AggregateSpec:
    """Definition of a running aggregate.

    `partial` maps input rows to partial aggregates in the table's schema, and `combine` reduces
    those to one row per key. `combine` must be associative and commutative, so that the result
    does not depend on micro-batch boundaries.
    """

    name: str
    landed: StructType
    partial: Callable[[DataFrame], DataFrame]
    combine: Callable[[DataFrame], DataFrame]


class RunningAggregateTable:
    """The warehouse table that stores the results of an `AggregateSpec`.

    Each micro-batch appends its own aggregates, so its cost does not grow with the table. Every few
    batches and at the end of a run, recent folders of similar size are compacted, so a row is
    rewritten only a logarithmic number of times. `read` combines any uncompacted folders.
    """

    def __init__(self, warehouse: Warehouse, tally: AggregateSpec):
        # A batch's rows and ID must be committed atomically, which only FolderTable supports.
        self.table = FolderTable(warehouse.spark, f"{warehouse.path}/{tally.name}")
        self._tally = tally

    def read(self) -> DataFrame:
        """Return the current aggregates, one row per key."""
        version = self.table.current()
        df = self.table.read(version)
        return self._tally.combine(df) if len(version.folders) > 1 else df

    def run(self, feed: FileFeed) -> DataFrame:
        """Process the feed until the query terminates and return the current aggregates."""
        self.start(feed).awaitTermination()
        self.merge()
        return self.read()

    def start(self, feed: FileFeed) -> StreamingQuery:
        """Start a streaming query on the feed, creating the table if it does not exist.

        Raises `SchemaMismatchError` if an existing input file has missing or unexpected columns.
        """
        spark = self.table.spark
        landing.validate_file_columns(spark, [str(feed.path)], self._tally.landed)
        partial_df = self._tally.partial(feed.read(spark, self._tally.landed))
        self.table.create(
            self._tally.combine(
                schemas.empty_dataframe(spark, partial_df.schema)
            ).schema
        )
        # Batch IDs are specific to a checkpoint, so store the checkpoint with the table.
        return feed.start(partial_df, self._add, f"{self.table.path}/_stream")

    def merge(self, beyond: int = 0) -> None:
        """Compact the table if more than `beyond` folders follow the base folder.

        Compaction starts at the first folder, if any, that meets the `COMPACTION_RATIO` threshold.
        """
        version = self.table.current()
        if len(version.folders) <= beyond + 1:
            return
        folder_dfs = (
            self.table.read(replace(version, folders=[folder]))
            for folder in version.folders
        )
        sizes = list(map(estimated_bytes, folder_dfs))
        for index, size in enumerate(sizes[:-1]):
            if sum(sizes[index + 1 :]) >= COMPACTION_RATIO * size:
                self.table.consolidate(self._tally.combine, spared=index)
                return

    def _add(self, batch: DataFrame, batch_id: int) -> None:
        if batch_id <= self.table.properties().get(_LAST_BATCH_KEY, -1):
            # This batch is already committed, but it must still be consumed to update the state store.
            batch.write.format("noop").mode("append").save()
            return
        self.table.append(
            lambda _: self._tally.combine(batch), properties={_LAST_BATCH_KEY: batch_id}
        )
        self.merge(beyond=MERGE_EVERY)
