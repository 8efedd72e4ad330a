"""Integrity checks for warehouse tables, which do not enforce primary or foreign keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit

from listenhouse.entities import Entity
from listenhouse.functions.nulls import all_not_null
from listenhouse.operators.dedupe import count_variants, split_duplicates
from listenhouse.operators.joins import anti_join


def duplicate_ids(entity: Entity, stored: DataFrame) -> DataFrame:
    """Return ids stored more than once, with their total and distinct row counts."""
    counts = count_variants(
        split_duplicates(stored, entity.key).maybe_repeated, entity.key
    )
    return counts.filter(col("copies") > 1).select(
        *entity.labels(), "copies", "variants"
    )


def find_orphan_keys(
    plays: DataFrame, entity: Entity, dimension: DataFrame
) -> DataFrame:
    """Return foreign keys missing from the dimension, with their play count and time range."""
    references = plays.select(entity.id, "play_id", "played_at").filter(
        all_not_null(entity.id)
    )
    return (
        anti_join(references, dimension, [entity.id])
        .groupBy(
            lit(entity.table).alias("table_name"), col(entity.id).alias("missing_id")
        )
        .agg(
            count_distinct("play_id").alias("plays"),
            F.min("played_at").alias("first_played_at"),
            F.max("played_at").alias("last_played_at"),
        )
    )


def find_timestamp_format_duplicates(plays: DataFrame) -> DataFrame:
    """Return plays stored under multiple ids because their raw timestamp formats differ."""
    natural_key = ["track_id", "played_at"]
    split = split_duplicates(
        plays.select(*natural_key, "play_id").filter(all_not_null(*natural_key)),
        natural_key,
    )
    return (
        split.maybe_repeated.distinct()
        .groupBy(*natural_key)
        .agg(
            count("*").alias("id_count"),
            F.min("play_id").alias("least_play_id"),
            F.max("play_id").alias("greatest_play_id"),
        )
        .filter(col("id_count") > 1)
    )
