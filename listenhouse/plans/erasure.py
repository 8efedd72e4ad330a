"""Erase the listening history of listeners who leave the service."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, desc, lit

from listenhouse import scratch
from listenhouse.entities import PLAY
from listenhouse.functions.keys import play_id
from listenhouse.operators import flatten
from listenhouse.operators.incremental import new_records
from listenhouse.operators.joins import lookup_join, union_all
from listenhouse.session import parallel_map
from listenhouse.sources.landing import decode_responses
from listenhouse.sources.table import Transform
from listenhouse.sources.warehouse import Warehouse

PAGES = "history_pages"
RESPONSES = "history_responses"
STAGED_PLAYS = "staged_plays"


def erase(listener_ids: Collection[int], warehouse: Warehouse) -> DataFrame:
    """Delete the listeners' pages, responses, and any staged or stored plays exclusive to them.

    Play ids do not include the listener, so ownership is resolved from the landing data, and plays
    shared with other listeners are retained. Landing rows are deleted last so that an interrupted
    run can resolve ownership again. Matching rows are also deleted from any other table with a
    `listener_id` or `play_id` column, such as a quarantine table.
    Returns `removed_rows` per `table_name` and `record_id`; a rerun returns no rows.

    Erased rows are only removed from the tables' current files. Older files remain in
    `unused_folders`, which an operator must delete to complete the erasure.
    """
    should_erase = col("listener_id").isin(list(listener_ids)).eqNullSafe(True)
    pages, responses = (warehouse.table(name).read() for name in (PAGES, RESPONSES))

    def get_play_ids(predicate: Column) -> DataFrame:
        sources = pages.filter(predicate), decode_responses(
            responses.filter(predicate), flatten.LISTEN_FIELDS
        )
        play_id_col = play_id(col("track.id"), col("played_at")).alias(PLAY.id)
        return union_all(flatten.items(df).select(play_id_col) for df in sources)

    candidate_ids = scratch.materialize(
        get_play_ids(should_erase).distinct(), "their-plays"
    )
    exclusive_ids = new_records(candidate_ids, get_play_ids(~should_erase), PLAY.key)
    exclusive_ids = scratch.materialize(exclusive_ids, "erased-plays")

    def delete_by_play_id(name: str) -> DataFrame:
        return _delete_rows(
            warehouse,
            name,
            gone=lambda df: lookup_join(df, exclusive_ids, PLAY.key, "left_semi"),
            kept=lambda df: lookup_join(df, exclusive_ids, PLAY.key, "left_anti"),
        )

    def delete_by_listener_id(name: str) -> DataFrame:
        return _delete_rows(
            warehouse,
            name,
            gone=lambda df: df.filter(should_erase),
            kept=lambda df: df.filter(~should_erase),
        )

    names = sorted({STAGED_PLAYS, PLAY.table, *warehouse.table_names()})
    columns = {name: warehouse.table(name).schema().names for name in names}
    listener_tables = [name for name in names if "listener_id" in columns[name]]
    play_tables = [
        name
        for name in names
        if PLAY.id in columns[name] and name not in listener_tables
    ]
    delete_counts = parallel_map(warehouse.spark, delete_by_play_id, play_tables)
    delete_counts += parallel_map(
        warehouse.spark, delete_by_listener_id, listener_tables
    )
    return union_all(delete_counts)


def find_most_active_listener(pages: DataFrame) -> list[int]:
    """Return the listener with the most pages (lowest id on ties) as a list, empty if none."""
    counts = pages.groupBy("listener_id").count().orderBy(desc("count"), "listener_id")
    return [row.listener_id for row in counts.head(1)]


def _delete_rows(
    warehouse: Warehouse, name: str, gone: Transform, kept: Transform
) -> DataFrame:
    table = warehouse.table(name)
    record_id = col(table.schema().names[0]).cast("string").alias("record_id")
    deleted = gone(table.read()).groupBy(lit(name).alias("table_name"), record_id)
    deleted = scratch.materialize(
        deleted.agg(count("*").alias("removed_rows")), "removed"
    )
    if not deleted.isEmpty():
        table.rewrite(kept)
    return deleted
