"""Track similarity models based on audio features or session co-occurrence."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit, log1p, posexplode, xxhash64

from listenhouse import scratch
from listenhouse.operators.graphs import embed_nodes
from listenhouse.operators.kmeans import fit_centres, nearest_centre
from listenhouse.operators.neighbours import nearest_neighbours
from listenhouse.operators.sequences import number_sessions
from listenhouse.schemas import UNIT_FEATURES
from listenhouse.sources.table import Table

NUM_NEIGHBOURS = 5
NUM_CLUSTERS = 8
EMBEDDING_DIM = 32
EMBEDDING_PASSES = 2


def find_similar_tracks(
    vectors: DataFrame, k: int = NUM_NEIGHBOURS, search_factor: float = 1.0
) -> DataFrame:
    """Find the `k` nearest neighbours of each track from `audio_feature_vectors`.

    The result is exact by default. A `search_factor` below 1 trades recall for speed.
    """
    neighbours = nearest_neighbours(vectors, len(UNIT_FEATURES), k, search_factor)
    return neighbours.withColumnRenamed("id", "track_id")


def cluster_by_sound(
    vectors: DataFrame, centres_table: Table, num_clusters: int = NUM_CLUSTERS
) -> DataFrame:
    """Fit k-means on `audio_feature_vectors`, write the centres and assign tracks to clusters."""
    points = scratch.materialize(vectors, "sounds")
    centres = lit(fit_centres(points, num_clusters).tolist()).cast(
        "array<array<double>>"
    )
    features = (
        col("centre")[index].alias(name) for index, name in enumerate(UNIT_FEATURES)
    )
    indexed_centres = vectors.sparkSession.range(1, numPartitions=1).select(
        posexplode(centres).alias("cluster", "centre")
    )
    return assign_clusters(
        points, centres_table.overwrite(indexed_centres.select("cluster", *features))
    )


def assign_clusters(vectors: DataFrame, centres: DataFrame) -> DataFrame:
    """Assign each new or existing track from `audio_feature_vectors` to its nearest `cluster`."""
    centre_matrix = np.array([row[1:] for row in sorted(centres.collect())]).reshape(
        -1, len(UNIT_FEATURES)
    )
    cluster = nearest_centre(col("vector"), centre_matrix).alias("cluster")
    return vectors.select(col("id").alias("track_id"), cluster)


def learn_session_embeddings(listens: DataFrame, dim: int = EMBEDDING_DIM) -> DataFrame:
    """Learn a unit-length `embedding` per played track. Dot products measure session similarity.

    No audio features are required, so this supports similarity search for tracks that lack them.
    """
    session_id = xxhash64("listener_id", "session_number").alias("context")
    memberships = (
        number_sessions(scratch.materialize_if_needed(listens, "listens"))
        .groupBy(col("track_id").alias("node"), session_id)
        .agg(log1p(count("*")).alias("weight"))
    )
    embeddings = embed_nodes(
        scratch.materialize(memberships, "sessions"), dim, EMBEDDING_PASSES
    )
    return embeddings.select(
        col("node").alias("track_id"), col("vector").alias("embedding")
    )
