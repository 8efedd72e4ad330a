"""Skew-resistant window operations that never sort all rows of a key in a single task.

A window partitioned by listener or track would do that, and one shared account or hit track can
hold a third of the rows. These operators split each key's rows into ordered buckets, process the
buckets in parallel and carry only a summary of each bucket over to the next. Buckets that are
still too large are range-partitioned by row count.
"""

from collections.abc import Sequence
from datetime import timedelta
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    count,
    explode,
    greatest,
    isnull,
    lag,
    lead,
    lit,
    max_by,
    sequence,
    some,
    struct,
    when,
    zeroifnull,
)

from listenhouse import scratch
from listenhouse.functions.times import HOUR, to_micros, period_index
from listenhouse.operators.joins import range_partition_hot_keys, lookup_join

# Maximum gap between consecutive listens in the same session.
SESSION_GAP = timedelta(minutes=30)


def with_next_listen(
    listens: DataFrame, id_col: str, max_gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Return listens that are followed by another from the same listener within `max_gap`.

    Adds `next_<id_col>` and the `gap` between the two in microseconds; timestamp ties are broken
    by `id_col`. Listens at the start of each time bucket are also copied into the previous one,
    so that buckets can be processed independently.
    """
    listens = scratch.materialize_if_needed(listens, "listens")
    bucket_width = 4 * max_gap
    played_at = col("played_at")
    bucket = period_index(played_at, bucket_width)
    lookback_bucket = period_index(played_at - lit(max_gap), bucket_width)
    buckets = when(bucket == lookback_bucket, array(bucket)).otherwise(
        array(bucket, lookback_bucket)
    )
    key = ["listener_id", "_stretch"]
    order_by = ["played_at", id_col]
    partitioned = range_partition_hot_keys(
        listens.withColumn("_stretch", explode(buckets)), key, order_by
    )
    # Likewise, copy the first listen of each partition of a hot bucket into the previous partition.
    boundary_rows = (
        partitioned.filter("_part > 0")
        .groupBy(*key, "_part")
        .agg(F.min(struct(*order_by)).alias("_first"))
        .withColumn(
            "_part", lag("_part").over(Window.partitionBy(*key).orderBy("_part"))
        )
        .select(*key, "_part", "_first.*", lit(True).alias("_is_opener"))
    )
    window = Window.partitionBy(*key, "_part").orderBy(*order_by)
    return (
        partitioned.unionByName(boundary_rows, allowMissingColumns=True)
        .withColumns(
            {
                f"next_{id_col}": lead(id_col).over(window),
                "gap": period_index(lead(played_at).over(window))
                - period_index(played_at),
            }
        )
        .filter((col("_stretch") == bucket) & (col("gap") <= to_micros(max_gap)))
        .filter(isnull("_is_opener"))
        .drop("_stretch", "_part", "_is_opener")
    )


class GapSessionizer:
    """Sessionizes each key's rows, starting a session when `position` jumps by more than `gap`.

    `position` must be a non-negative integer. Rows in the same slot (a bucket of width `gap`)
    always share a session, so only each slot's minimum and maximum need sorting. `df` is scanned
    more than once.
    """

    def __init__(self, df: DataFrame, key: Sequence[str], position: Column, gap: int):
        self._rows = df.withColumn("_slot", call_function("div", position, lit(gap)))
        self._key = key
        self._position = position
        self._gap = gap

    def slots(self, **aggs: Column) -> DataFrame:
        """Compute `aggs` per slot and add `chain`, the 1-based session number within each key."""
        aggs |= {"_start": F.min(self._position), "_end": F.max(self._position)}
        slots = self._rows.groupBy(*self._key, "_slot").agg(
            *(expr.alias(name) for name, expr in aggs.items())
        )
        sessionized = sessionize_intervals(
            slots, self._key, col("_start"), col("_end"), self._gap
        )
        return sessionized.drop("_start", "_end")

    def rows_of(self, slots: DataFrame) -> DataFrame:
        """Inner join the input rows to `slots`, adding each slot's columns to its rows."""
        return lookup_join(self._rows, slots, [*self._key, "_slot"], "inner").drop(
            "_slot"
        )


def sessionize_intervals(
    intervals: DataFrame, key: Sequence[str], start: Column, end: Column, gap: int
) -> DataFrame:
    """Add a session number, `chain`, shared by intervals that overlap or are at most `gap` apart.

    This sorts all intervals of a key in one task, so pass pre-aggregated rows whose count is
    bounded by a date or value range, not raw rows.
    """
    window = Window.partitionBy(*key).orderBy(start, end)
    prev_max_end = F.max(end).over(window.rowsBetween(Window.unboundedPreceding, -1))
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        intervals.withColumn(
            "_opens", when(start - prev_max_end <= gap, 0).otherwise(1)
        )
        .withColumn("chain", F.sum("_opens").over(running_window))
        .drop("_opens")
    )


def number_sessions(listens: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Add a 1-based `session_number` per listener; inactivity over `gap` starts a new session."""
    sessionizer = GapSessionizer(
        listens, ["listener_id"], period_index(col("played_at")), to_micros(gap)
    )
    return sessionizer.rows_of(sessionizer.slots()).withColumnRenamed(
        "chain", "session_number"
    )


def aggregate_trailing_days(days: DataFrame, length: int, **aggs: Column) -> DataFrame:
    """Compute `aggs` over a trailing window of `length` days ending on each `play_date` in `days`.

    Aggregates can use the `is_that_day` column to distinguish that date's rows from earlier ones.
    """
    play_date = col("play_date")
    return (
        days.withColumn("_ends", explode(sequence(play_date, play_date + (length - 1))))
        .withColumn("is_that_day", col("_ends") == play_date)
        .groupBy(col("_ends").alias("play_date"))
        .agg(
            some("is_that_day").alias("_occurs"),
            *(expr.alias(name) for name, expr in aggs.items()),
        )
        .filter("_occurs")
        .drop("_occurs")
    )


def aggregate_preceding_rows(
    df: DataFrame,
    key: Sequence[str],
    bucket: Column,
    order_by: Sequence[str | Column],
    how: Literal["max", "sum"],
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add `output_col`: the running max or sum of `value` per key, excluding the current row.

    Rows are ordered by `bucket`, which must not be null, then by `order_by`. The first row of a
    key gets null for max and 0 for sum. `df` is scanned more than once.
    """
    agg_func = {"max": F.max, "sum": F.sum}[how]
    preceding_frame = (Window.unboundedPreceding, -1)
    bucket_key = [*key, "_stretch"]
    bucket_window = (
        Window.partitionBy(*bucket_key).orderBy(*order_by).rowsBetween(*preceding_frame)
    )
    key_window = (
        Window.partitionBy(*key).orderBy("_stretch").rowsBetween(*preceding_frame)
    )

    df = range_partition_hot_keys(
        df.withColumn("_stretch", bucket), bucket_key, order_by
    )
    df = df.withColumn("_stretch", struct("_stretch", "_part")).drop("_part")
    prefix_aggs = (
        df.groupBy(*bucket_key)
        .agg(agg_func(value).alias("_total"))
        .select(*bucket_key, agg_func("_total").over(key_window).alias("_carried"))
    )
    partials = col("_carried"), agg_func(value).over(bucket_window)
    combined = (
        greatest(*partials)
        if how == "max"
        else sum(zeroifnull(partial) for partial in partials)
    )
    return (
        df.join(prefix_aggs, bucket_key)
        .withColumn(output_col, combined)
        .drop("_stretch", "_carried")
    )


def build_validity_intervals(
    observations: DataFrame, key: str, time_col: str, value_col: str
) -> DataFrame:
    """Collapse each key's runs of equal values into `valid_from`, `valid_to` and `observations`.

    Requires one observation per key and timestamp, and no null values. Runs are first computed
    per hour. Only an hour's first and last runs can cross its boundaries, so only those are
    merged per key.
    """
    hour_window = Window.partitionBy(key, "_hour").orderBy(time_col)
    observations = scratch.materialize_if_needed(observations, "observations")
    by_hour = observations.withColumn("_hour", period_index(col(time_col), HOUR))
    hourly_runs = (
        range_partition_hot_keys(by_hour, [key, "_hour"], [time_col])
        .withColumn("_hour", struct("_hour", "_part"))
        .withColumn(
            "_opens",
            when(lag(value_col).over(hour_window) == col(value_col), 0).otherwise(1),
        )
        .withColumn("_run", F.sum("_opens").over(hour_window))
        .groupBy(key, "_hour", "_run", value_col)
        .agg(F.min(time_col).alias(time_col), count("*").alias("observations"))
        .withColumn("_ends", lead(time_col).over(hour_window))
    )

    is_first_run = col("_run") == 1
    is_last_run = col("_ends").isNull()
    # An hour's interior runs are already complete, so each gets its own group.
    merge_group = when(~is_first_run & ~is_last_run, col(time_col))
    merge_window = Window.partitionBy(key, "_group").orderBy(time_col)
    is_continuation = is_first_run & (
        lag(value_col).over(merge_window) == col(value_col)
    )
    return (
        hourly_runs.withColumn("_group", merge_group)
        .withColumns(
            {
                "_ends": coalesce("_ends", lead(time_col).over(merge_window)),
                "_opens": when(is_continuation, 0).otherwise(1),
            }
        )
        .withColumn("_run", F.sum("_opens").over(merge_window))
        .groupBy(key, "_group", "_run", value_col)
        .agg(
            F.min(time_col).alias("valid_from"),
            max_by("_ends", time_col).alias("valid_to"),
            F.sum("observations").alias("observations"),
        )
        .select(key, "valid_from", "valid_to", value_col, "observations")
    )
