"""Backfill audio features for existing tracks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, struct, when

from listenhouse import schemas
from listenhouse.operators.dedupe import aggregate_per_id
from listenhouse.operators.features import with_features_struct, with_features
from listenhouse.operators.joins import lookup_join
from listenhouse.sources.table import Table, WriteResult


def backfill(source: Table, lookups: DataFrame, target: Table) -> DataFrame:
    """Overwrite `target` with the `source` rows and their latest features, and read it back.

    The latest values replace existing ones even when null, so the result goes to a development
    table for review before use. The schema of `source` may predate the feature columns.
    """
    if source.path == target.path:
        raise ValueError("a backfill can erase values, so it needs a target of its own")
    refreshed = with_features(source.read(), lookups)
    return target.overwrite(
        schemas.conform_to_schema(refreshed, schemas.TRACKS, source.path)
    )


def promote(dev_table: Table, tracks: Table) -> WriteResult:
    """Update the stored tracks with the features from a reviewed backfill table.

    Swapping the tables would lose tracks loaded since the backfill; this leaves them unchanged.
    The result includes every row with a `promoted` flag.
    """
    approved_features = aggregate_per_id(
        dev_table.read(), "track_id", new=F.max(struct(*schemas.FEATURES))
    )
    is_promoted = col("new").isNotNull()
    updates = {
        name: when(is_promoted, col("new")[name]).otherwise(col(name))
        for name in schemas.FEATURES
    }

    def apply_updates(stored: DataFrame) -> DataFrame:
        joined = lookup_join(stored, approved_features, ["track_id"])
        return joined.withColumns({**updates, "promoted": is_promoted}).drop("new")

    return tracks.rewrite(apply_updates, remarks=["promoted"])


def fill_null_features(tracks: Table, lookups: DataFrame) -> WriteResult:
    """Fill null features of stored tracks with the latest values, leaving other values unchanged.

    The result includes a `filled_count` for each row.
    """
    latest = col("current")
    fill_flags = (
        col(name).isNull() & latest[name].isNotNull() for name in schemas.FEATURES
    )
    updates = {name: coalesce(name, latest[name]) for name in schemas.FEATURES}
    updates["filled_count"] = sum(flag.cast("int") for flag in fill_flags)

    def fill_nulls(stored: DataFrame) -> DataFrame:
        return (
            with_features_struct(stored, lookups).withColumns(updates).drop("current")
        )

    return tracks.rewrite(fill_nulls, remarks=["filled_count"])
