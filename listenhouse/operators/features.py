"""Get the latest audio features per track and join them to track rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, struct

from listenhouse.functions.features import in_range
from listenhouse.operators.dedupe import max_per_key
from listenhouse.operators.incremental import prefilter_stored_rows
from listenhouse.operators.joins import lookup_join
from listenhouse.schemas import FEATURES, UNIT_FEATURES


def lookups_by_track(
    lookups: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Select `track_id`, `lookup_id`, `fetched_at` and `features`, dropping null track ids."""
    return lookups.filter(col("id").isNotNull()).select(
        col("id").alias("track_id"), "lookup_id", "fetched_at", *features
    )


def newest_per_track(by_track: DataFrame) -> DataFrame:
    """Return the latest lookup record for each track, even if its features are null.

    Lookups can arrive late, so they are ordered by `fetched_at`; `lookup_id` only breaks ties.
    """
    return max_per_key(by_track, ["track_id"], first_by=["fetched_at", "lookup_id"])


def get_latest_features(
    lookups: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Return the given features from the latest lookup for each `track_id`."""
    return newest_per_track(lookups_by_track(lookups, features)).select(
        "track_id", *features
    )


def with_features(tracks: DataFrame, lookups: DataFrame) -> DataFrame:
    """Replace each track's features with the latest values, or nulls if it has no lookup."""
    filtered_lookups = prefilter_stored_rows(
        tracks.select(col("track_id").alias("id")), lookups, ["id"]
    )
    return lookup_join(
        tracks.drop(*FEATURES), get_latest_features(filtered_lookups), ["track_id"]
    )


def with_features_struct(tracks: DataFrame, lookups: DataFrame) -> DataFrame:
    """Add each track's latest features as the struct column `current`."""
    latest = get_latest_features(lookups).select(
        "track_id", struct(*FEATURES).alias("current")
    )
    return lookup_join(tracks, latest, ["track_id"])


def audio_feature_vectors(lookups: DataFrame) -> DataFrame:
    """Return a `vector` of the seven latest unit features per track `id`, if all are in range."""
    tracks = get_latest_features(lookups, UNIT_FEATURES)
    for feature in UNIT_FEATURES:
        tracks = tracks.filter(in_range(feature))
    return tracks.select(
        col("track_id").alias("id"), array(*UNIT_FEATURES).alias("vector")
    )
