"""Listener behaviour reports. Each takes the listens extracted from pages by `flatten.listens`."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    greatest,
    lit,
    sort_array,
    struct,
    unix_date,
    when,
)

from listenhouse import scratch
from listenhouse.operators.features import get_latest_features
from listenhouse.operators.joins import lookup_join
from listenhouse.operators.sequences import number_sessions, with_next_listen

MICROS_PER_MS = 1000


def build_sessions(listens: DataFrame) -> DataFrame:
    """Return each listener's numbered sessions with time range, counts and first and last track.

    A gap of more than 30 minutes ends a session. Timestamp ties are broken by track id.
    """
    session_keys = ["listener_id", "session_number"]
    track_stats = (
        number_sessions(scratch.materialize_if_needed(listens, "listens"))
        .groupBy(*session_keys, "track_id")
        .agg(
            count("*").alias("listens"),
            F.min("played_at").alias("first"),
            F.max("played_at").alias("last"),
        )
    )
    return track_stats.groupBy(*session_keys).agg(
        F.min("first").alias("started_at"),
        F.max("last").alias("ended_at"),
        F.sum("listens").alias("listens"),
        count("*").alias("tracks"),
        F.min(struct("first", "track_id"))["track_id"].alias("first_track_id"),
        F.max(struct("last", "track_id"))["track_id"].alias("last_track_id"),
    )


def compute_skip_rates(listens: DataFrame, lookups: DataFrame) -> DataFrame:
    """Compute the skip rate of each track.

    A listen is a skip if the next one starts before half the track has played. Only listens with
    a known track duration and a subsequent listen in the same session are evaluated.
    """
    gaps = scratch.materialize_if_needed(
        with_next_listen(listens, "track_id").select("track_id", "gap"), "gaps"
    )
    durations = get_latest_features(lookups, ["duration_ms"]).filter(
        col("duration_ms") > 0
    )
    # Comparing in integer milliseconds is exact here and cannot overflow for any duration.
    doubled_gap_ms = call_function("div", 2 * col("gap"), lit(MICROS_PER_MS))
    return (
        lookup_join(gaps, durations, ["track_id"], "inner")
        .groupBy("track_id")
        .agg(
            count("*").alias("judged"),
            count_if(doubled_gap_ms < col("duration_ms")).alias("skipped"),
        )
        .withColumn("skip_rate", col("skipped") / col("judged"))
    )


def count_transitions(listens: DataFrame) -> DataFrame:
    """Count transitions and distinct listeners per pair of consecutive tracks within a session."""
    pair_counts = (
        with_next_listen(listens, "track_id")
        .withColumnsRenamed(
            {"track_id": "from_track_id", "next_track_id": "to_track_id"}
        )
        .groupBy("from_track_id", "to_track_id")
        .agg(
            count("*").alias("transitions"),
            count_distinct("listener_id").alias("listeners"),
        )
    )
    pair_counts = scratch.materialize(pair_counts, "transitions")
    totals = pair_counts.groupBy("from_track_id").agg(
        F.sum("transitions").alias("total")
    )
    return lookup_join(pair_counts, totals, ["from_track_id"]).select(
        *pair_counts.columns, (col("transitions") / col("total")).alias("share")
    )


def build_recaps(listens: DataFrame) -> DataFrame:
    """Return each listener's activity counts, longest daily streak and top track.

    Ties for the top track are broken by the lowest track id.
    """
    listener = col("listener_id")
    track = col("track_id")
    day = col("day")
    counts = (
        listens.withColumn("day", unix_date(col("played_at").cast("date")))
        .groupingSets([[listener, track], [listener, day]], listener, track, day)
        .agg(count(lit(1)).alias("listens"))
    )
    track_listens = when(track.isNotNull(), col("listens"))
    track_sort_key = when(track.isNotNull(), struct(-col("listens"), track))
    return counts.groupBy(listener).agg(
        F.sum(track_listens).alias("listens"),
        count(track).alias("tracks"),
        count(day).alias("active_days"),
        # The list is bounded at one element per calendar day, regardless of listen volume.
        _longest_streak(collect_list(day)).alias("longest_streak"),
        F.min(track_sort_key)["track_id"].alias("top_track_id"),
        F.max(track_listens).alias("top_track_listens"),
    )


def _longest_streak(days: Column) -> Column:
    def update_streak(acc: Column, day: Column) -> Column:
        streak = when(day == acc["day"] + 1, acc["streak"] + 1).otherwise(1)
        longest = greatest(acc["longest"], streak)
        return struct(
            day.alias("day"), streak.alias("streak"), longest.alias("longest")
        )

    initial_state = lit(None).cast("struct<day: int, streak: bigint, longest: bigint>")
    return aggregate(sort_array(days), initial_state, update_streak)["longest"]
