"""Community detection by maximizing bipartite modularity (Barber, 2007).

With the communities of one side fixed, each node on the other side can be assigned its best
community independently. The algorithm alternates between sides, which never lowers modularity, and
merges closely connected communities between iterations. It never generates pairs of nodes from the
same side, and the number of communities is determined by the data.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, struct, when, xxhash64

from listenhouse import scratch
from listenhouse.operators.graphs import Graph
from listenhouse.operators.joins import lookup_join

# Stop iterating once no communities merge and modularity (at most 1) improves by less than this.
TOLERANCE = 1e-3


def find_communities(memberships: DataFrame, merge_threshold: float) -> DataFrame:
    """Assign each `node` a `community`, given materialized rows of `node`, `context` and `weight`.

    A community merges into a larger one if the weight between them exceeds the expected weight by
    `merge_threshold` times its internal weight. Modularity alone would merge small communities of
    a large graph over a single edge. Weights must be integers, so that the result does not depend
    on partitioning.
    """
    total = memberships.agg(F.sum("weight")).first()[0] or 1
    contexts = _BipartiteSide(memberships, "node", "context", total)
    nodes = _BipartiteSide(memberships, "context", "node", total)

    assignments = nodes.degrees.withColumn("community", xxhash64("node"))
    prev_modularity = -math.inf
    while True:
        gains = nodes.ties(_select_best_community(contexts.ties(assignments)))
        gains = scratch.materialize(gains, "ties")
        assignments = _select_best_community(gains)
        merges = scratch.materialize(
            _find_merges(gains, assignments, total, merge_threshold), "merges"
        )
        modularity = (assignments.agg(F.sum(F.round("gain"))).first()[0] or 0) / total
        if modularity - prev_modularity < TOLERANCE and merges.isEmpty():
            return assignments.select("node", "community")
        new_community = coalesce("into", "community").alias("community")
        assignments = lookup_join(assignments, merges, ["community"]).select(
            "node", "degree", new_community
        )
        prev_modularity = modularity


class _BipartiteSide:
    """One side of a bipartite graph, whose nodes are assigned to the other side's communities."""

    def __init__(
        self, memberships: DataFrame, source_column: str, target_column: str, total: int
    ):
        edges = memberships.select(source_column, target_column, "weight").toDF(
            "source", "target", "weight"
        )
        degrees = edges.groupBy(col("target").alias("node")).agg(
            F.sum("weight").alias("degree")
        )
        self.degrees = scratch.materialize(degrees, "degrees")
        self._graph, self._total = Graph(edges), total

    def ties(self, source_assignments: DataFrame) -> DataFrame:
        """Return the `weight` per `node` and `community`, and its `gain` over expected weight."""
        messages = self._graph.send(
            source_assignments.select("node", "community"), "community"
        )
        volumes = source_assignments.groupBy("community").agg(
            F.sum("degree").alias("volume")
        )
        weights = scratch.materialize_if_needed(
            messages.agg(F.sum("weight").alias("weight")), "weights"
        )
        expected_weight = col("degree") * (col("volume") / self._total)
        return lookup_join(
            lookup_join(weights, self.degrees, ["node"]), volumes, ["community"]
        ).select(
            "node",
            "degree",
            "community",
            "weight",
            (col("weight") - expected_weight).alias("gain"),
        )


def _select_best_community(gains: DataFrame) -> DataFrame:
    best = gains.groupBy("node", "degree").agg(
        F.max(struct("gain", "community")).alias("best")
    )
    return scratch.materialize(best.select("node", "degree", "best.*"), "communities")


def _find_merges(
    gains: DataFrame, assignments: DataFrame, total: int, merge_threshold: float
) -> DataFrame:
    """Return each `community` to merge and its target (`into`).

    The target is the neighbour with the highest gain, provided that it is larger and the gain
    passes the merge threshold.
    """
    node_communities = assignments.select("node", col("community").alias("home"))
    edges = (
        lookup_join(gains, node_communities, ["node"])
        .groupBy("community", "home")
        .agg(F.sum("weight").alias("n"))
        .selectExpr("stack(2, community, home, n, 0L, home, community, 0L, n)")
    )
    edges = scratch.materialize(edges.toDF("one", "other", "out", "back"), "flows")

    internal_weight = F.sum(when(col("one") == col("other"), col("out")).otherwise(0))
    weight_sums = struct(
        F.sum("out").alias("out"),
        F.sum("back").alias("back"),
        internal_weight.alias("within"),
    )
    volumes = edges.groupBy("one").agg(weight_sums)
    pairs = (
        edges.filter("one != other")
        .groupBy("one", "other")
        .agg(expr("sum(out + back) AS n"))
    )
    pairs = lookup_join(pairs, volumes.toDF("one", "own"), ["one"], hot_in=edges)
    pairs = lookup_join(pairs, volumes.toDF("other", "theirs"), ["other"], hot_in=edges)

    gain = expr(
        f"n - own.out * (theirs.back / {total}) - own.back * (theirs.out / {total})"
    )
    volume_diff = expr("theirs.out + theirs.back - own.out - own.back")
    is_larger = (volume_diff > 0) | ((volume_diff == 0) & (col("other") > col("one")))
    should_merge = is_larger & (gain > merge_threshold * col("own.within"))
    return (
        pairs.groupBy("one")
        .agg(
            F.max(struct(gain, "other", should_merge.alias("merges"))).alias("closest")
        )
        .filter("closest.merges")
        .select(col("one").alias("community"), col("closest.other").alias("into"))
    )
