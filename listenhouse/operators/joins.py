"""Joins that handle skewed keys when neither side is small enough to broadcast."""

import math
from collections import Counter
from collections.abc import Iterable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from listenhouse import scratch
from listenhouse.sizes import fits_broadcast, is_small, prevent_broadcast

# Number of hash buckets used to measure skew, regardless of key cardinality.
NUM_BUCKETS = 8192
# A bucket's keys are hot if it exceeds this fraction of the rows, about eight times the average.
HOT_KEY_FRACTION = 0.001
# Target size of each split of a hot key, as a fraction of an average shuffle partition.
TASK_SIZE_FRACTION = 0.25


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: Sequence[str],
    how: str = "left",
    hot_in: DataFrame | None = None,
) -> DataFrame:
    """Join `df` to a lookup table with one or a few rows per key. Null keys never match.

    `lookup_df` is broadcast if its measured size allows. Otherwise the hot keys of `df` are
    detected and salted. Detection scans `df`; if that is expensive, pass a cheaper DataFrame with
    the same keys as `hot_in`.
    """
    if fits_broadcast(lookup_df):
        return df.join(broadcast(lookup_df), list(key), how)
    salter = KeySalter(df if hot_in is None else hot_in, key)
    return (
        salter.spread(df)
        .join(salter.repeat(prevent_broadcast(lookup_df)), salter.key, how)
        .drop(salter.name)
    )


def anti_join(df: DataFrame, lookup_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the rows of `df` with no match in `lookup_df`. Keys in `df` must be non-null.

    Optimized for few unmatched rows. If the lookup keys are too large to broadcast, the missing
    keys usually are not, so they are computed from the distinct keys first to avoid shuffling `df`.
    """
    lookup_keys = lookup_df.select(*key).distinct()
    if is_small(lookup_keys):
        return lookup_join(df, lookup_keys, key, "left_anti")
    missing_keys = df.select(*key).distinct().join(lookup_keys, list(key), "left_anti")
    return lookup_join(
        df, scratch.materialize(missing_keys, "missing-keys"), key, "left_semi"
    )


class KeySalter:
    """Salts hot keys to split them across tasks in proportion to their row counts."""

    name = "_salt"

    def __init__(self, df: DataFrame, key: Sequence[str]):
        self.key = [*key, self.name]
        self._pieces = _splits_per_key(df, key)

    def spread(self, df: DataFrame) -> DataFrame:
        """Assign each row one of its key's salt values."""
        # Adding the partition id distributes identical rows too. Unlike a random number, it gives
        # a row the same salt when a failed task is retried.
        hashable_cols = (name for name, dtype in df.dtypes if "map<" not in dtype)
        row_hash = F.hash(*hashable_cols).cast("bigint") + spark_partition_id()
        salt = pmod(row_hash, self._pieces).cast("int")
        return df.withColumn(self.name, when(self._pieces > 1, salt).otherwise(0))

    def repeat(self, lookup_df: DataFrame) -> DataFrame:
        """Replicate each row once for every salt value of its key."""
        return lookup_df.withColumn(
            self.name, explode(sequence(lit(0), self._pieces - 1))
        )


def range_partition_hot_keys(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str | Column]
) -> DataFrame:
    """Add `_part`: a 1-based range partition id ordered by `order_by` for hot keys, otherwise 0.

    Hot keys are split in proportion to their row counts, however narrow their value range. Rows
    of a key that tie on `order_by` share a partition. `df` is scanned more than once.
    """
    hot_buckets = {} if is_small(df) else _find_hot_buckets(df, key)
    if not hot_buckets:
        return df.withColumn("_part", lit(0))
    is_hot = _hash_bucket(df, key).isin(list(hot_buckets))
    hot_df = df.filter(is_hot).repartitionByRange(
        sum(hot_buckets.values()), *key, *order_by
    )
    # Range boundaries are sampled, so materialize to give all consumers the same partition ids.
    hot_df = scratch.materialize(
        hot_df.withColumn("_part", spark_partition_id() + 1), "parts"
    )
    return df.filter(~is_hot).withColumn("_part", lit(0)).union(hot_df)


def join_null_safe(
    left: DataFrame, right: DataFrame, key: Sequence[str], how: str
) -> DataFrame:
    """Join on `key` with null-safe equality, keeping the key columns from `left`."""
    right_aliases = {name: f"_right_{name}" for name in key}
    condition = reduce(
        and_,
        (col(name).eqNullSafe(col(alias)) for name, alias in right_aliases.items()),
    )
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def _splits_per_key(df: DataFrame, key: Sequence[str]) -> Column:
    hot_buckets = _find_hot_buckets(df, key)
    bucket = _hash_bucket(df, key)
    if not hot_buckets:
        return lit(1)
    splits_by_bucket = expr(
        f"map({', '.join(f'{bucket_id}, {n}' for bucket_id, n in hot_buckets.items())})"
    )
    return when(bucket.isin(list(hot_buckets)), splits_by_bucket[bucket]).otherwise(1)


def _find_hot_buckets(df: DataFrame, key: Sequence[str]) -> dict[int, int]:
    """Map each hot bucket to the number of splits it needs, largest bucket first."""
    counts = Counter(dict(df.groupBy(_hash_bucket(df, key)).count().collect()))
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    total_rows = counts.total()
    return {
        bucket_id: math.ceil(count / total_rows * num_partitions / TASK_SIZE_FRACTION)
        for bucket_id, count in counts.most_common()
        if count / total_rows
        > max(HOT_KEY_FRACTION, TASK_SIZE_FRACTION / num_partitions)
    }


def _hash_bucket(df: DataFrame, key: Sequence[str]) -> Column:
    """Return the key's hash bucket, casting to the types in `df` since hashes depend on type."""
    dtypes = dict(df.dtypes)
    key_hash = xxhash64(*(col(name).try_cast(dtypes[name]) for name in key))
    return pmod(key_hash, lit(NUM_BUCKETS)).cast("int")
