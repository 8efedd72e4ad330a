"""Artist graph models based on listening transitions and shared album credits."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from listenhouse import scratch
from listenhouse.operators.components import connected_components
from listenhouse.operators.graphs import page_rank
from listenhouse.operators.joins import lookup_join
from listenhouse.operators.sequences import with_next_listen

PAGE_RANK_ITERATIONS = 20
DAMPING = 0.85


def rank_by_transitions(
    artist_listens: DataFrame, iterations: int = PAGE_RANK_ITERATIONS
) -> DataFrame:
    """Run PageRank on transitions between different artists, weighted by transition count."""
    transitions = (
        with_next_listen(artist_listens, "artist_id")
        .filter(col("artist_id") != col("next_artist_id"))
        .groupBy(
            col("artist_id").alias("source"), col("next_artist_id").alias("target")
        )
        .agg(count("*").alias("weight"))
    )
    artists = artist_listens.select(col("artist_id").alias("node")).distinct()
    scores = page_rank(
        artists, scratch.materialize(transitions, "flows"), iterations, DAMPING
    )
    return scores.withColumnRenamed("node", "artist_id")


def find_collaboration_groups(credits: DataFrame) -> DataFrame:
    """Assign each credited artist to a connected component of the shared-album graph.

    Linking each artist to one artist per album gives the same components as linking all pairs.
    """
    credits = scratch.materialize(
        credits.select("album_id", "artist_id").distinct(), "credits"
    )
    representatives = credits.groupBy("album_id").agg(F.min("artist_id").alias("other"))
    edges = lookup_join(credits, representatives, ["album_id"]).select(
        col("artist_id").alias("one"), "other"
    )
    members = connected_components(
        scratch.materialize_if_needed(edges.distinct(), "links")
    )
    groups = members.groupBy("component").agg(
        F.min("node").alias("group_id"), count("*").alias("group_size")
    )
    return lookup_join(members, groups, ["component"]).select(
        col("node").alias("artist_id"), "group_id", "group_size"
    )
