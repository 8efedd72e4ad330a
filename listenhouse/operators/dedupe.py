"""Deduplicate records by key.

These operators use aggregations rather than windows, so each task partially aggregates its rows
before the shuffle and even a heavily skewed key adds no extra cost. Null is a regular key value.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, lit, struct, xxhash64

from listenhouse import scratch
from listenhouse.sizes import fits_broadcast, is_small


class DuplicateSplit(NamedTuple):
    """Result of `split_duplicates`. All rows with the same key are in the same DataFrame."""

    single: DataFrame
    maybe_repeated: DataFrame


def min_per_key(
    df: DataFrame,
    key: Sequence[str],
    first_by: Sequence[str] = (),
    **aggregates: Column
) -> DataFrame:
    """Return the minimum record per key, deterministically across row orders and reruns.

    Records are compared on the `first_by` columns, then on the remaining columns from left to
    right, with nulls first. Any extra `aggregates` are computed over all records of the key.
    """
    return _one_per_key(df, key, first_by, F.min, aggregates)


def max_per_key(
    df: DataFrame,
    key: Sequence[str],
    first_by: Sequence[str] = (),
    **aggregates: Column
) -> DataFrame:
    """Return the maximum record per key; see `min_per_key`."""
    return _one_per_key(df, key, first_by, F.max, aggregates)


def aggregate_per_id(df: DataFrame, id_column: str, **aggregates: Column) -> DataFrame:
    """Return one row of `aggregates` per non-null id.

    Use this before joining a dimension table, which may contain duplicate ids.
    """
    non_null = df.filter(col(id_column).isNotNull())
    return non_null.groupBy(id_column).agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )


def count_copies(df: DataFrame) -> DataFrame:
    """Return each distinct record with its occurrence count (`copies`)."""
    return df.groupBy(*df.columns).agg(count("*").alias("copies"))


def count_variants(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Count the rows (`copies`) and distinct records (`variants`) per key."""
    aggregates = F.sum("copies").alias("copies"), count("*").alias("variants")
    return count_copies(df).groupBy(*key).agg(*aggregates)


def split_duplicates(df: DataFrame, key: Sequence[str]) -> DuplicateSplit:
    """Split `df` into rows whose key is definitely unique and possible duplicates.

    When duplicates are rare, detecting them by an eight-byte key hash avoids shuffling full rows.
    If there are too many duplicate hashes to broadcast, all rows are treated as `maybe_repeated`.
    """
    fallback = DuplicateSplit(df.filter(lit(False)), df)
    if is_small(df):
        return fallback
    key_hash = xxhash64(*key)
    duplicate_hashes = count_copies(df.select(key_hash.alias("_hash"))).filter(
        col("copies") > 1
    )
    duplicate_hashes = scratch.materialize(duplicate_hashes.select("_hash"), "repeats")
    if not fits_broadcast(duplicate_hashes):
        return fallback
    duplicate_hashes = broadcast(duplicate_hashes)
    hash_matches = key_hash == col("_hash")
    return DuplicateSplit(
        df.join(duplicate_hashes, hash_matches, "anti"),
        df.join(duplicate_hashes, hash_matches, "semi"),
    )


def distinct_rows(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the same rows as `df.distinct()`, shuffling far less if nearly all keys are unique."""
    split = split_duplicates(df, key)
    return split.single.union(split.maybe_repeated.distinct())


def _one_per_key(
    df: DataFrame,
    key: Sequence[str],
    first_by: Sequence[str],
    agg_func: Callable[[Column], Column],
    aggregates: dict[str, Column],
) -> DataFrame:
    other_columns = [name for name in df.columns if name not in (*key, *first_by)]
    deduplicated = df.groupBy(*key).agg(
        agg_func(struct(*first_by, *other_columns)).alias("_record"),
        *(expr.alias(name) for name, expr in aggregates.items()),
    )
    return deduplicated.select(*key, "_record.*", *aggregates).select(
        *df.columns, *aggregates
    )
