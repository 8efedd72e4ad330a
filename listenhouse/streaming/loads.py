"""Load the star schema directly from incoming pages, without a staging area.

Rows are deduplicated against the target tables, so these streams are stateless, batch loads can
run concurrently, and a micro-batch replayed after a restart appends only the missing rows.
"""

from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from listenhouse import schemas
from listenhouse.entities import STAR, TRACK, Entity
from listenhouse.plans import extract
from listenhouse.plans.load import LoadPolicy, load, require_table
from listenhouse.session import parallel_map
from listenhouse.sources import landing
from listenhouse.sources.warehouse import Warehouse
from listenhouse.streaming.feeds import FileFeed


def start_load(
    entity: Entity,
    feed: FileFeed,
    lookups_path: str,
    warehouse: Warehouse,
    policy: LoadPolicy = LoadPolicy(),
) -> StreamingQuery:
    """Start loading the entity from each micro-batch of pages, reading only its required fields."""
    spark = warehouse.spark

    def load_batch(batch_df: DataFrame, _: int) -> None:
        # Safe to collect: the file count is bounded by the feed's `files_per_batch`.
        files = [
            unquote(file)
            for (file,) in batch_df.select("file_path").distinct().collect()
        ]
        landing.validate_file_columns(spark, files, schemas.page_schema())
        lookups_df = (
            landing.read_lookups(spark, lookups_path) if entity is TRACK else None
        )
        load(
            entity,
            extract.extract_entity(entity, batch_df, lookups_df),
            warehouse,
            policy,
        )

    pages_df = feed.read(
        spark, schemas.page_schema(extract.get_required_fields(entity))
    )
    pages_df = pages_df.select("*", "_metadata.file_path")
    return feed.start(pages_df, load_batch, f"{warehouse.path}/_streams/{entity.table}")


def stream_loads(
    feed: FileFeed,
    lookups_path: str,
    warehouse: Warehouse,
    entities: Sequence[Entity] = STAR,
    policy: LoadPolicy = LoadPolicy(),
) -> None:
    """Run one streaming query per entity until the feed ends. The target tables must exist.

    If a query fails, its error is raised after the others finish (or are stopped, for an unbounded feed).
    """
    for entity in entities:
        require_table(entity, warehouse)
    queries = [
        start_load(entity, feed, lookups_path, warehouse, policy) for entity in entities
    ]

    def await_query(query: StreamingQuery) -> None:
        try:
            query.awaitTermination()
        finally:
            for other_query in queries if feed.interval else ():
                other_query.stop()

    parallel_map(warehouse.spark, await_query, queries)
