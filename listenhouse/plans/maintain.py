"""Upserts and compaction for stale rows, duplicates and small files left by insert-only loads."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, lit, struct

from listenhouse.entities import PLAY, STAR, Entity
from listenhouse.functions.nulls import all_not_null
from listenhouse.operators.dedupe import max_per_key, min_per_key, split_duplicates
from listenhouse.operators.incremental import prefilter_stored_keys
from listenhouse.operators.joins import lookup_join
from listenhouse.session import parallel_map
from listenhouse.sources.table import Table, WriteResult
from listenhouse.sources.warehouse import Warehouse


def upsert(entity: Entity, staged: DataFrame, table: Table) -> WriteResult:
    """Upsert the latest accepted record for each id, replacing all existing rows with that id.

    Selects the record that sorts last within the latest `load_date`; null ids are ignored.
    Returns all table rows with an `action` of `updated`, `inserted` or `kept`.
    """
    key = list(entity.key)
    incoming = entity.accepted(entity.bind_staged(staged)).filter(all_not_null(*key))
    latest = max_per_key(incoming, key, first_by=["load_date"]).drop("load_date")

    def merge(stored: DataFrame) -> DataFrame:
        existing_keys = (
            prefilter_stored_keys(incoming, stored, key)
            .distinct()
            .withColumn("action", lit("updated"))
        )
        upserted = latest.join(existing_keys, key, "left").fillna(
            {"action": "inserted"}
        )
        unchanged = lookup_join(
            stored, incoming.select(*key).distinct(), key, "left_anti"
        )
        return upserted.unionByName(unchanged.withColumn("action", lit("kept")))

    return table.rewrite(merge, remarks=["action"])


def compact_plays(table: Table) -> WriteResult:
    """Deduplicate the fact table, keeping the earliest row per id, and partition it by play date.

    Returns the retained rows with their `play_date` and a `removed_rows` count per id.
    """
    sort_key = struct(col("played_at").isNull(), "played_at")
    return _compact_table(PLAY, table, sort_key)


def compact_dimension(entity: Entity, table: Table) -> WriteResult:
    """Deduplicate a dimension, keeping the row with the fewest nulls for each id.

    Ties go to the row that sorts first. Returns the retained rows with a `removed_rows` count.
    """
    null_count = sum(col(name).isNull().cast("int") for name in entity.schema.names)
    return _compact_table(entity, table, null_count)


def compact(
    warehouse: Warehouse, entities: Sequence[Entity] = STAR
) -> dict[Entity, WriteResult]:
    """Compact the entities' tables in parallel, removing duplicates and merging small files."""

    def compact_entity(entity: Entity) -> WriteResult:
        table = warehouse.table(entity.table)
        return (
            compact_plays(table) if entity is PLAY else compact_dimension(entity, table)
        )

    return dict(zip(entities, parallel_map(warehouse.spark, compact_entity, entities)))


def _compact_table(entity: Entity, table: Table, rank: Column) -> WriteResult:
    """Rewrite the table, keeping the lowest-`rank` row per key. Loads may run concurrently."""

    def deduplicate(stored: DataFrame) -> DataFrame:
        unique, duplicates = split_duplicates(stored, entity.key)
        ranked = duplicates.withColumn("_rank", rank)
        deduplicated = min_per_key(
            ranked, entity.key, ["_rank"], removed_rows=count("*") - 1
        )
        return deduplicated.drop("_rank").unionByName(
            unique.withColumn("removed_rows", lit(0))
        )

    return table.consolidate(
        deduplicate, remarks=["removed_rows"], layout=entity.layout
    )
