"""Audio feature audits: range validation, pending lookups and backfill impact."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    isnull,
    least,
    lit,
    max_by,
    struct,
    when,
)

from listenhouse.functions.features import in_range
from listenhouse.operators import flatten
from listenhouse.operators.dedupe import aggregate_per_id
from listenhouse.operators.features import with_features_struct
from listenhouse.operators.joins import union_all
from listenhouse.schemas import FEATURES
from listenhouse.session import run_in_parallel
from listenhouse.sources.table import Table

WORKLIST_FIELDS = ("track.id",)
OUTCOMES = ("filled", "erased", "changed", "unchanged", "still_null")


def write_validated_lookups(
    lookups: DataFrame, valid_table: Table, invalid_table: Table
) -> DataFrame:
    """Write valid and invalid lookups to separate tables and return each out-of-range value."""
    is_invalid = coalesce(~least(*(in_range(name) for name in FEATURES)), lit(False))
    _, invalid_lookups = run_in_parallel(
        lookups.sparkSession,
        lambda: valid_table.overwrite(lookups.filter(~is_invalid)),
        lambda: invalid_table.overwrite(lookups.filter(is_invalid)),
    )
    invalid_values = [
        when(~in_range(name), col(name).cast("double")).alias(name) for name in FEATURES
    ]
    return (
        invalid_lookups.unpivot(["lookup_id", "id"], invalid_values, "feature", "value")
        .filter(col("value").isNotNull())
        .select("lookup_id", "feature", col("id").alias("track_id"), "value")
    )


def find_pending_lookups(
    pages: DataFrame, tracks: DataFrame, lookups: DataFrame
) -> DataFrame:
    """Return landed or stored tracks that have no lookup or whose latest lookup is incomplete.

    The `items` column counts played items so frequently played tracks can be prioritized.
    """
    played_items = flatten.items(pages).select(
        col("track.id").alias("track_id"), "position"
    )
    candidates = aggregate_per_id(
        union_all([played_items, tracks.select("track_id")]),
        "track_id",
        items=count("position"),
    )
    is_incomplete = greatest(*(col(name).isNull() for name in FEATURES))
    lookup_stats = aggregate_per_id(
        lookups.withColumnRenamed("id", "track_id"),
        "track_id",
        lookups=count("*"),
        last_lookup_at=F.max("fetched_at"),
        incomplete=max_by(is_incomplete, struct("fetched_at", "lookup_id")),
    )
    reason = when(isnull("lookups"), "never_looked_up").when(
        col("incomplete"), "incomplete"
    )
    return (
        candidates.join(lookup_stats, "track_id", "left")
        .select(
            "track_id", reason.alias("reason"), "lookups", "last_lookup_at", "items"
        )
        .filter(col("reason").isNotNull())
        .fillna({"lookups": 0})
    )


def count_backfill_changes(tracks: DataFrame, lookups: DataFrame) -> DataFrame:
    """Count stored values per feature that a backfill would fill, erase, change or leave as is."""
    outcomes = with_features_struct(
        tracks.select("track_id", *FEATURES), lookups
    ).unpivot(
        [],
        [_classify_change(name).alias(name) for name in FEATURES],
        "feature",
        "outcome",
    )
    all_features = tracks.sparkSession.range(1).select(
        explode(lit(list(FEATURES))).alias("feature")
    )
    return (
        union_all([outcomes, all_features])
        .groupBy("feature")
        .agg(*(count_if(col("outcome") == name).alias(name) for name in OUTCOMES))
    )


def _classify_change(feature: str) -> Column:
    old = col(feature)
    new = col("current")[feature]
    return (
        when(old.isNull() & new.isNull(), "still_null")
        .when(old.isNull(), "filled")
        .when(new.isNull(), "erased")
        .when(old == new, "unchanged")
        .otherwise("changed")
    )
