"""Distinct counts, frequent tracks and quantiles from Spark's mergeable sketches."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    struct,
    when,
    xxhash64,
)

from listenhouse.functions.features import is_finite
from listenhouse.functions.nulls import all_not_null
from listenhouse.functions.times import month_start
from listenhouse.operators import flatten
from listenhouse.operators.dedupe import aggregate_per_id
from listenhouse.operators.frequent import find_frequent_values
from listenhouse.operators.joins import lookup_join
from listenhouse.operators.sequences import aggregate_trailing_days
from listenhouse.sources.table import Table

AUDIENCE_FIELDS = ("track.album.artists.id",)

# HyperLogLog with 2^13 registers has a standard error of 1.2% and takes at most 8 KB.
HLL_LG_CONFIG_K = 13
VARIETY_WINDOW_DAYS = 28

MIN_SUPPORT = 0.005
QUANTILE_FEATURES = ("tempo", "energy", "valence")
PERCENTILES = (10, 50, 90)
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def estimate_artist_audience(pages: DataFrame) -> DataFrame:
    """Return the exact item count and approximate distinct listeners per first-listed artist."""
    return aggregate_per_id(
        flatten.items(pages).withColumn("artist_id", flatten.first_artist()["id"]),
        "artist_id",
        items=count("*"),
        listeners=hll_sketch_estimate(hll_sketch_agg("listener_id", HLL_LG_CONFIG_K)),
    )


def update_daily_track_sketches(sketch_table: Table, plays: DataFrame) -> DataFrame:
    """Merge `plays` into a table with one HLL sketch of track ids per `play_date`; return its rows.

    Later runs only need to pass new plays. Sketches ignore duplicate ids, so reprocessing plays
    is idempotent.
    """
    # Hash first so that an empty id is counted; the sketch skips empty strings.
    new_sketches = (
        plays.filter(all_not_null("track_id", "played_at"))
        .groupBy(col("played_at").cast("date").alias("play_date"))
        .agg(hll_sketch_agg(xxhash64("track_id"), HLL_LG_CONFIG_K).alias("tracks"))
    )
    if not sketch_table.create(new_sketches.schema, new_sketches):
        merged_sketch = hll_union_agg("tracks").alias("tracks")
        sketch_table.rewrite(
            lambda existing_df: existing_df.union(new_sketches)
            .groupBy("play_date")
            .agg(merged_sketch)
        )
    return sketch_table.read()


def estimate_rolling_variety(
    daily_sketches: DataFrame, window_days: int = VARIETY_WINDOW_DAYS
) -> DataFrame:
    """Estimate distinct tracks for each day and for the rolling window ending on that day."""
    return aggregate_trailing_days(
        daily_sketches,
        window_days,
        day_tracks=_estimate_distinct_count(when(col("is_that_day"), col("tracks"))),
        rolling_tracks=_estimate_distinct_count(col("tracks")),
    )


def estimate_variety_between(
    daily_sketches: DataFrame, start_date: date, end_date: date
) -> int:
    """Estimate the number of distinct tracks played from `start_date` to `end_date`, inclusive."""
    sketches_in_range = daily_sketches.filter(
        col("play_date").between(start_date, end_date)
    )
    return sketches_in_range.agg(_estimate_distinct_count(col("tracks"))).first()[0]


def find_frequent_tracks(
    plays: DataFrame, min_support: float = MIN_SUPPORT
) -> DataFrame:
    """Find tracks with a play share of at least `min_support`. May include some just below it."""
    frequent = find_frequent_values(
        plays, col("track_id"), min_support, error=min_support / 20
    )
    return frequent.withColumnRenamed("value", "track_id")


def estimate_feature_quantiles(plays: DataFrame, tracks: DataFrame) -> DataFrame:
    """Estimate monthly quantiles of the audio features, weighted by play count."""
    finite_values = {
        name: when(is_finite(col(name)), col(name)) for name in QUANTILE_FEATURES
    }
    track_features = aggregate_per_id(
        tracks,
        "track_id",
        **{name: F.max(value) for name, value in finite_values.items()}
    )
    monthly_plays = plays.filter(all_not_null("track_id", "played_at")).select(
        month_start(col("played_at")).alias("month"), "track_id"
    )
    probabilities = [percent / 100 for percent in PERCENTILES]
    quantile_aggs = [
        struct(
            count(name).alias("value_count"),
            percentile_approx(name, probabilities, QUANTILE_ACCURACY).alias("values"),
        ).alias(name)
        for name in QUANTILE_FEATURES
    ]
    quantiles = inline(arrays_zip(lit(list(PERCENTILES)), "spread.values"))
    return (
        lookup_join(monthly_plays, track_features, ["track_id"], "inner")
        .groupBy("month")
        .agg(*quantile_aggs)
        .unpivot("month", None, "feature", "spread")
        .select("*", quantiles.alias("percent", "value"))
        .select("month", "feature", "percent", "spread.value_count", "value")
    )


def _estimate_distinct_count(sketches: Column) -> Column:
    return hll_sketch_estimate(hll_union_agg(sketches))
