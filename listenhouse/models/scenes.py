"""Detect artist communities from shared listeners, at coarse (scene) and fine (circle) levels."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, length

from listenhouse import scratch
from listenhouse.operators.communities import find_communities
from listenhouse.operators.joins import lookup_join

# Merge thresholds for scenes and for the finer-grained communities (circles).
SCENE_CLOSENESS = 0.1
COMMUNITY_CLOSENESS = 0.25


def count_listener_artist_listens(artist_listens: DataFrame) -> DataFrame:
    """Count `listens` per `listener_id` and `artist_id`, and materialize the result."""
    listen_counts = artist_listens.groupBy("listener_id", "artist_id").agg(
        count("*").alias("listens")
    )
    return scratch.materialize(listen_counts, "audiences")


def find_artist_communities(
    listen_counts: DataFrame, merge_threshold: float = COMMUNITY_CLOSENESS
) -> DataFrame:
    """Return a materialized mapping from `artist_id` to community id (`circle`).

    `listen_counts` is the output of `count_listener_artist_listens`.
    """
    # Use a log2 scale so that a single heavy listener cannot dominate the weights.
    weight = length(F.bin("listens")).alias("weight")
    memberships = listen_counts.select("artist_id", "listener_id", weight).toDF(
        "node", "context", "weight"
    )
    return find_communities(memberships, merge_threshold).toDF("artist_id", "circle")


def find_scenes(
    artist_listens: DataFrame, merge_threshold: float = SCENE_CLOSENESS
) -> DataFrame:
    """Return each played `artist_id` with its `scene_id` (smallest member id) and `scene_size`."""
    members = find_artist_communities(
        count_listener_artist_listens(artist_listens), merge_threshold
    )
    scenes = members.groupBy("circle").agg(
        F.min("artist_id").alias("scene_id"), count("*").alias("scene_size")
    )
    return lookup_join(members, scenes, ["circle"]).drop("circle")
