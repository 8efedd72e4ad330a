"""Impute energy for tracks that have no value in the audio feature source."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    lit,
    md5,
    sqrt,
    when,
    zeroifnull,
)

from listenhouse import scratch
from listenhouse.functions.features import in_range
from listenhouse.functions.nulls import all_not_null
from listenhouse.operators.dedupe import max_per_key, aggregate_per_id
from listenhouse.operators.features import get_latest_features
from listenhouse.operators.joins import lookup_join

# Hold out a quarter of the labelled tracks by matching on the MD5 hash of the track id.
HELD_OUT_PATTERN = "^[0-3]"
# Weight of the prior estimate as a pseudo-count of tracks, from the coarsest group to the finest.
PRIOR_TRACKS = {"artist_id": 0.25, "album_id": 4.0}
DEFAULT_ENERGY = 0.5


def predict_energy(plays: DataFrame, lookups: DataFrame) -> DataFrame:
    """Return the `predicted_energy` of each played track that is `unknown` or `held_out`.

    The prediction starts at the training set's `mean_energy` and is blended with the artist mean
    and then the album mean, each weighted by its track count. Held-out tracks include their true
    `energy`, which is never used for prediction.
    """
    labels = get_latest_features(lookups, ["energy"]).filter(in_range("energy"))
    role = (
        when(col("energy").isNull(), "unknown")
        .when(md5("track_id").rlike(HELD_OUT_PATTERN), "held_out")
        .otherwise("training")
    )
    tracks = (
        _most_frequent_credits(plays)
        .join(labels, "track_id", "left")
        .withColumn("role", role)
    )
    tracks = scratch.materialize(tracks, "tracks")
    training = tracks.filter("role = 'training'")
    to_predict = tracks.filter("role != 'training'")

    global_mean = training.agg(coalesce(avg("energy"), lit(DEFAULT_ENERGY))).first()[0]
    predictions = to_predict.withColumns(
        {"mean_energy": lit(global_mean), "predicted_energy": lit(global_mean)}
    )
    for group_column, prior_weight in PRIOR_TRACKS.items():
        totals = aggregate_per_id(
            training, group_column, total=F.sum("energy"), tracks=count("*")
        )
        weighted_sum = zeroifnull("total") + prior_weight * col("predicted_energy")
        predictions = (
            lookup_join(predictions, totals, [group_column], hot_in=to_predict)
            .withColumn(
                "predicted_energy", weighted_sum / (zeroifnull("tracks") + prior_weight)
            )
            .drop(group_column, "total", "tracks")
        )
    return predictions.select(
        "track_id", "role", "predicted_energy", "mean_energy", "energy"
    )


def held_out_rmse(predictions: DataFrame) -> DataFrame:
    """Return one row with the held-out RMSE of the model and of a global mean baseline."""

    def rmse(prediction_column: str) -> Column:
        return sqrt(avg((col(prediction_column) - col("energy")) ** 2))

    return predictions.filter("role = 'held_out'").agg(
        count("*").alias("held_out_tracks"),
        rmse("predicted_energy").alias("error"),
        rmse("mean_energy").alias("error_of_mean"),
    )


def _most_frequent_credits(plays: DataFrame) -> DataFrame:
    """Return each played track's most frequent artist and album pair, preferring fewer nulls."""
    credits = (
        plays.filter(all_not_null("track_id"))
        .groupBy("track_id", *PRIOR_TRACKS)
        .count()
    )
    non_null_count = sum(all_not_null(name).cast("int") for name in PRIOR_TRACKS)
    most_frequent = max_per_key(
        credits.withColumn("named", non_null_count), ["track_id"], ["named", "count"]
    )
    return most_frequent.drop("named", "count")
