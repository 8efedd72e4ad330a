"""Entity resolution for recordings released under multiple track ids."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lower, trim

from listenhouse import scratch
from listenhouse.functions.nulls import all_not_null
from listenhouse.operators.dedupe import aggregate_per_id
from listenhouse.operators.joins import lookup_join
from listenhouse.operators.sequences import GapSessionizer

# Maximum duration difference for two releases to match as the same recording.
LENGTH_TOLERANCE_MS = 2000


def group_reissues(plays: DataFrame, tracks: DataFrame) -> DataFrame:
    """Cluster each artist's tracks by normalized title and similar duration, dropping singletons.

    Clusters are built by chaining adjacent durations, which avoids pairwise comparisons.
    """
    recordings = aggregate_per_id(
        tracks,
        "track_id",
        title=lower(trim(F.min("name"))),
        length=F.max("duration_ms"),
    ).filter((col("title") != "") & (col("length") > 0))
    artist_tracks = plays.select("artist_id", "track_id").filter(
        all_not_null("artist_id", "track_id")
    )
    candidates = lookup_join(
        artist_tracks.distinct(),
        recordings,
        ["track_id"],
        "inner",
        hot_in=artist_tracks,
    )

    blocking_keys = ["artist_id", "title"]
    sessionizer = GapSessionizer(
        scratch.materialize_if_needed(candidates, "issues"),
        blocking_keys,
        col("length"),
        LENGTH_TOLERANCE_MS,
    )
    cluster_window = Window.partitionBy(*blocking_keys, "chain")
    clusters = (
        sessionizer.slots(least=F.min("track_id"), size=count("*"))
        .withColumn("canonical_track_id", F.min("least").over(cluster_window))
        .withColumn("group_size", F.sum("size").over(cluster_window))
        .filter(col("group_size") > 1)
    )
    members = sessionizer.rows_of(clusters)
    return members.select("artist_id", "track_id", "canonical_track_id", "group_size")
