"""Reports on plays over time, built from the fact table and its dimensions.

Duplicate rows count as one play, and plays with a null timestamp are excluded. Plays are
pre-aggregated by id and period before joining a dimension, so hot keys do not skew the join.
Dimensions are deduplicated to one row per id to prevent join fan-out.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_distinct,
    broadcast,
    col,
    collect_set,
    count,
    count_if,
    desc,
    expr,
    get,
    inline,
    isnotnull,
    lit,
    posexplode,
    row_number,
    sort_array,
    struct,
    transform,
    trunc,
    try_divide,
    when,
    zeroifnull,
)

from listenhouse import scratch
from listenhouse.entities import PLAY
from listenhouse.functions.features import in_range
from listenhouse.functions.nulls import all_not_null
from listenhouse.functions.times import month_start
from listenhouse.operators.dedupe import distinct_rows, aggregate_per_id
from listenhouse.operators.joins import lookup_join, union_all
from listenhouse.operators.sequences import aggregate_trailing_days

CHART_SIZE = 10
MOOD_FEATURES = ("danceability", "energy", "valence")
WEEK_DAYS = 7


def build_monthly_chart(
    plays: DataFrame, tracks: DataFrame, top_n: int = CHART_SIZE
) -> DataFrame:
    """Return each month's most played tracks, with their overall rank in the previous month.

    Tracks are ranked by their count of distinct play ids, with ties broken by the lowest track id.
    """
    monthly_plays = plays.select(
        "play_id", "track_id", month_start(col("played_at")).alias("month")
    )
    counts = (
        distinct_rows(monthly_plays, PLAY.key)
        .filter(all_not_null("month", "track_id"))
        .groupBy("month", "track_id")
        .agg(count("*").alias("plays"))
    )
    counts = scratch.materialize(counts, "monthly-plays")
    # Spark pushes down the rank limit, so each task shuffles only its top rows per month.
    rank_window = Window.partitionBy("month").orderBy(desc("plays"), "track_id")
    ranked = counts.withColumn("chart_rank", row_number().over(rank_window))
    chart = scratch.materialize(ranked.filter(col("chart_rank") <= top_n), "chart")

    chart_tracks = lookup_join(
        tracks.select("track_id", "name"), chart, ["track_id"], "left_semi"
    )
    return (
        chart.join(
            aggregate_per_id(chart_tracks, "track_id", track_name=F.min("name")),
            "track_id",
            "left",
        )
        .join(_compute_previous_ranks(counts, chart), ["month", "track_id"], "left")
        .select(
            "month", "chart_rank", "track_id", "plays", "track_name", "previous_rank"
        )
    )


def _compute_previous_ranks(counts: DataFrame, chart: DataFrame) -> DataFrame:
    """Compute previous-month ranks without a sort, by counting tracks at or above each entry."""
    previous_month = counts.select(
        add_months("month", 1).alias("month"),
        "track_id",
        struct(-col("plays"), "track_id").alias("standing"),
    )
    chart_entries = lookup_join(
        previous_month, chart, ["month", "track_id"], "left_semi"
    )
    # There is at most one entry per chart position, so the broadcast is always safe.
    return (
        previous_month.select("month", col("standing").alias("rival"))
        .join(broadcast(chart_entries), "month")
        .filter(col("rival") <= col("standing"))
        .groupBy("month", "track_id")
        .agg(count("*").cast("int").alias("previous_rank"))
    )


def aggregate_by_artist_year(
    plays: DataFrame, tracks: DataFrame, artists: DataFrame
) -> DataFrame:
    """Aggregate plays, distinct tracks and known listening time by artist and year.

    Each play is assigned the maximum positive duration stored for its track.
    """
    track_counts = (
        distinct_rows(plays, PLAY.key)
        .filter(all_not_null("artist_id", "played_at"))
        .groupBy("artist_id", F.year("played_at").alias("play_year"), "track_id")
        .agg(count("*").alias("plays"))
    )
    durations = aggregate_per_id(
        tracks.filter("duration_ms > 0"), "track_id", length=F.max("duration_ms")
    )
    play_count = col("plays")
    duration_ms = col("length")
    totals = (
        lookup_join(track_counts, durations, ["track_id"], hot_in=plays)
        .groupBy("artist_id", "play_year")
        .agg(
            F.sum(play_count).alias("plays"),
            count("track_id").alias("tracks"),
            F.sum(play_count * zeroifnull(duration_ms)).alias("listening_ms"),
            F.sum(when(duration_ms.isNull(), play_count).otherwise(0)).alias(
                "unknown_length_plays"
            ),
        )
    )
    artist_names = aggregate_per_id(artists, "artist_id", artist_name=F.min("name"))
    return totals.join(artist_names, "artist_id", "left").select(
        *totals.columns[:2], "artist_name", *totals.columns[2:]
    )


def build_calendar_rollup(plays: DataFrame) -> DataFrame:
    """Count distinct plays, tracks, albums and artists by day, month, year and overall.

    A rollup with four distinct counts would shuffle each row sixteen times. Instead, each id is
    shuffled once with its set of dates, then exploded to one row per month with a bitmask of days.
    An id counts towards a yearly or grand total only in its first month within that period.
    """
    metric_names = {
        "play_id": "plays",
        "track_id": "tracks",
        "album_id": "albums",
        "artist_id": "artists",
    }
    month = col("month")
    prev_active_month = col("earlier")
    year = trunc(month, "year")
    mask_sql = """aggregate(filter(dates, date -> trunc(date, 'month') = month), 0,
                            (bits, date) -> bits | shiftleft(1, dayofmonth(date) - 1))"""
    id_months = (
        plays.filter(all_not_null("played_at"))
        .withColumn("date", col("played_at").cast("date"))
        .unpivot("date", list(metric_names), "kind", "id")
        .filter(all_not_null("id"))
        .groupBy("id", "kind")
        .agg(sort_array(collect_set("date")).alias("dates"))
        .withColumn("months", array_distinct(transform("dates", month_start)))
        .select(
            "kind", "dates", "months", posexplode("months").alias("number", "month")
        )
        .withColumns(
            {"days": expr(mask_sql), "earlier": get("months", col("number") - 1)}
        )
    )

    def build_period(grain: str, start: Column, id_count: Column) -> Column:
        return struct(
            lit(grain).alias("grain"),
            start.alias("period_start"),
            id_count.alias("ids"),
        )

    periods = array(
        *(
            build_period("day", month + day, expr(f"sum(getbit(days, {day}))"))
            for day in range(31)
        ),
        build_period("month", month, count("*")),
        build_period(
            "year",
            year,
            count_if(prev_active_month.isNull() | (prev_active_month < year)),
        ),
        build_period(
            "all", lit(None).cast("date"), count_if(prev_active_month.isNull())
        ),
    )
    counts = (
        id_months.groupBy("kind", month)
        .agg(periods.alias("periods"))
        .select("kind", inline("periods"))
        .filter(col("ids") > 0)
    )
    grand_total_row = plays.sparkSession.range(1, numPartitions=1).select(
        lit("all").alias("grain")
    )
    agg_exprs = (
        F.sum(when(col("kind") == id_column, col("ids")).otherwise(0)).alias(name)
        for id_column, name in metric_names.items()
    )
    return (
        union_all([counts, grand_total_row])
        .groupBy("grain", "period_start")
        .agg(*agg_exprs)
    )


def build_sound_profile(plays: DataFrame, tracks: DataFrame) -> DataFrame:
    """Compute daily means of the mood features and a 7-day rolling mean of valence.

    Means are weighted by play count. Each track uses its maximum in-range value of a feature, and
    plays with no valid value are excluded from that feature's mean.
    """
    track_counts = (
        distinct_rows(plays, PLAY.key)
        .filter(all_not_null("played_at"))
        .groupBy(col("played_at").cast("date").alias("play_date"), "track_id")
        .agg(count("*").alias("plays"))
    )
    feature_aggs = {
        name: F.max(when(in_range(name), col(name))) for name in MOOD_FEATURES
    }
    play_count = col("plays")
    daily_totals = (
        track_counts.join(
            aggregate_per_id(tracks, "track_id", **feature_aggs), "track_id", "left"
        )
        .groupBy("play_date")
        .agg(
            F.sum(play_count).alias("plays"),
            *(
                F.sum(play_count * col(name)).alias(f"{name}_sum")
                for name in feature_aggs
            ),
            *(
                F.sum(when(isnotnull(name), play_count)).alias(f"{name}_plays")
                for name in feature_aggs
            ),
        )
    )

    def weighted_mean(feature: str, condition: Column) -> Column:
        sums = (
            F.sum(when(condition, col(f"{feature}_{suffix}")))
            for suffix in ("sum", "plays")
        )
        return try_divide(*sums)

    is_current_day = col("is_that_day")
    return aggregate_trailing_days(
        daily_totals,
        WEEK_DAYS,
        plays=F.sum(when(is_current_day, play_count)),
        **{
            f"mean_{name}": weighted_mean(name, is_current_day)
            for name in MOOD_FEATURES
        },
        week_valence=weighted_mean("valence", lit(True)),
    )


def compute_decade_mix(plays: DataFrame, albums: DataFrame) -> DataFrame:
    """Compute the share of each month's plays by the decade of the album's earliest release."""
    album_counts = (
        distinct_rows(plays, PLAY.key)
        .filter(all_not_null("played_at"))
        .groupBy(month_start(col("played_at")).alias("month"), "album_id")
        .agg(count("*").alias("plays"))
    )
    year = F.year(F.min("release_date"))
    return (
        album_counts.join(
            aggregate_per_id(albums, "album_id", decade=year - year % 10),
            "album_id",
            "left",
        )
        .groupBy("month", "decade")
        .agg(F.sum("plays").alias("plays"), count("album_id").alias("albums"))
        .withColumn(
            "share", col("plays") / F.sum("plays").over(Window.partitionBy("month"))
        )
    )
