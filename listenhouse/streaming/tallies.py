"""Running aggregates: features, fetch cursors, response health, hourly counts and sessions.

Plays can arrive days late and a response can be redelivered at any time, so streams that
deduplicate keep every key in state instead of using a watermark. The state holds only keys and is
partitioned by the full key, never by listener or hour alone.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_size,
    col,
    lit,
    size,
    stack,
    transform,
    when,
    zeroifnull,
)

from listenhouse import schemas
from listenhouse.functions.times import hour_start, to_micros, play_time, period_index
from listenhouse.operators import flatten
from listenhouse.operators.features import lookups_by_track, newest_per_track
from listenhouse.operators.sequences import SESSION_GAP, sessionize_intervals
from listenhouse.sources.landing import STATUSES, decode_responses
from listenhouse.streaming.feeds import deduplicate_stream
from listenhouse.streaming.running import AggregateSpec


def _extract_page_cursors(pages: DataFrame) -> DataFrame:
    play_times = transform("items", lambda item: play_time(item["played_at"]))
    return pages.select(
        "listener_id",
        lit(1).alias("pages"),
        when(size("items") > 0, 0).otherwise(1).alias("empty_pages"),
        col("fetched_at").alias("last_fetched_at"),
        array_max(play_times).alias("newest_played_at"),
    )


def _merge_cursors(cursors: DataFrame) -> DataFrame:
    return cursors.groupBy("listener_id").agg(
        *(F.sum(name).alias(name) for name in ("pages", "empty_pages")),
        *(F.max(name).alias(name) for name in ("last_fetched_at", "newest_played_at")),
    )


def _count_responses(responses: DataFrame) -> DataFrame:
    counts = decode_responses(responses, ["played_at"]).select(
        "response_id",
        hour_start(col("fetched_at")).alias("hour_start"),
        lit(1).alias("responses"),
        *((col("status") == status).cast("int").alias(status) for status in STATUSES),
        zeroifnull(array_size("items")).alias("items"),
    )
    return deduplicate_stream(counts).drop("response_id")


def _flag_hourly_first_occurrences(pages: DataFrame) -> DataFrame:
    """Emit a count of 1 for the first occurrence of each listen, listener and track in an hour."""
    stacked_keys = stack(
        lit(3),
        *(lit("listens"), col("listener_id"), col("track_id"), col("played_at")),
        *(lit("listeners"), col("listener_id"), lit(None), col("hour")),
        *(lit("tracks"), lit(None), col("track_id"), col("hour")),
    )
    listens = flatten.track_listen_events(pages).withColumn(
        "hour", hour_start(col("played_at"))
    )
    keys = listens.select(stacked_keys.alias("kind", "listener_id", "track_id", "time"))
    metrics = ("listens", "listeners", "tracks")
    return deduplicate_stream(keys).select(
        hour_start(col("time")).alias("hour_start"),
        *((col("kind") == metric).cast("int").alias(metric) for metric in metrics),
    )


def _make_sum_combiner(key: str) -> Callable[[DataFrame], DataFrame]:
    def sum_by_key(df: DataFrame) -> DataFrame:
        return df.groupBy(key).agg(
            *(F.sum(name).alias(name) for name in df.drop(key).columns)
        )

    return sum_by_key


def _build_single_listen_sessions(pages: DataFrame) -> DataFrame:
    return deduplicate_stream(flatten.track_listen_events(pages)).select(
        "listener_id",
        col("played_at").alias("started_at"),
        col("played_at").alias("ended_at"),
        lit(1).alias("listens"),
    )


def _merge_sessions(sessions: DataFrame) -> DataFrame:
    agg_exprs = (
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.sum("listens").alias("listens"),
    )
    start = col("started_at")
    end = col("ended_at")
    # Sessions that start in the same SESSION_GAP-wide time bucket always merge. Pre-aggregating
    # them leaves only a few dozen rows per day to sort, even for a very active listener.
    buckets = sessions.groupBy(
        "listener_id", period_index(start, SESSION_GAP).alias("slot")
    ).agg(*agg_exprs)
    sessionized = sessionize_intervals(
        buckets,
        ["listener_id"],
        period_index(start),
        period_index(end),
        to_micros(SESSION_GAP),
    )
    return sessionized.groupBy("listener_id", "chain").agg(*agg_exprs).drop("chain")


_LISTEN_PAGE_SCHEMA = schemas.page_schema(flatten.LISTEN_FIELDS)

LATEST_FEATURES = AggregateSpec(
    "track_features", schemas.LOOKUPS, lookups_by_track, newest_per_track
)
LISTENER_CURSORS = AggregateSpec(
    "listener_cursors",
    schemas.page_schema(["played_at"]),
    _extract_page_cursors,
    _merge_cursors,
)
RESPONSE_HEALTH = AggregateSpec(
    "response_health",
    schemas.RESPONSES,
    _count_responses,
    _make_sum_combiner("hour_start"),
)
HOURLY_LISTENS = AggregateSpec(
    "hourly_listens",
    _LISTEN_PAGE_SCHEMA,
    _flag_hourly_first_occurrences,
    _make_sum_combiner("hour_start"),
)
SESSIONS = AggregateSpec(
    "sessions", _LISTEN_PAGE_SCHEMA, _build_single_listen_sessions, _merge_sessions
)

ALL_AGGREGATES = (
    LATEST_FEATURES,
    LISTENER_CURSORS,
    RESPONSE_HEALTH,
    HOURLY_LISTENS,
    SESSIONS,
)
