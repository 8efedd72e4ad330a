"""Graph message passing, with PageRank and node embeddings built on top of it."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    broadcast,
    col,
    concat,
    explode,
    isnull,
    lit,
    substr,
    when,
)
from pyspark.sql.group import GroupedData

from listenhouse import scratch
from listenhouse.functions.vectors import hashed_vector, norm, build_vector
from listenhouse.operators.joins import KeySalter, lookup_join, union_all
from listenhouse.sizes import fits_broadcast, prevent_broadcast

# Iterations between checkpoints, which limit recomputation after an executor is lost.
CHECKPOINT_INTERVAL = 5
# Regularization added to each node's degree when averaging its neighbours. It keeps small, weakly
# connected subgraphs from dominating an embedding (Qin and Rohe, 2013).
SMOOTHING = 5
# PageRank adds a synthetic node and prefixes the real node ids to avoid a name collision.
_LUMPED_NODE = "lump"
_NODE_PREFIX = "+"


class Graph:
    """Materialized edges (`source`, `target`, `weight`) prepared for iterative message passing."""

    def __init__(self, edges: DataFrame):
        self._salt = None if fits_broadcast(edges) else KeySalter(edges, ["source"])
        self._edges = (
            self._salt.spread(prevent_broadcast(edges))
            if self._salt
            else broadcast(edges)
        )

    def send(self, node_values: DataFrame, *group_cols: str) -> GroupedData:
        """Join each edge to its source node's values and group by the target `node`.

        `group_cols` are additional grouping columns.
        """
        node_values = node_values.withColumnRenamed("node", "source")
        if self._salt:
            messages = self._edges.join(self._salt.repeat(node_values), self._salt.key)
        else:
            messages = node_values.join(self._edges, "source")
        return messages.groupBy(col("target").alias("node"), *group_cols)


def page_rank(
    nodes: DataFrame, edges: DataFrame, num_iterations: int, damping: float
) -> DataFrame:
    """Compute a PageRank `score` per string `node`. Scores start uniform and sum to 1.

    Dangling nodes (no outgoing edges) distribute their score evenly to all nodes. They are lumped
    into one synthetic node with an edge to every other node (Ipsen and Selee, 2007), so each
    iteration is just a join and a sum, with no global aggregation.
    """
    transitions = _lumped_transition_edges(nodes, edges)
    graph = Graph(transitions)
    is_lumped_source = col("source") == _LUMPED_NODE
    # The lumped node links to all nodes evenly, so it also distributes the teleport probability.
    contribution = damping * col("score") + when(
        is_lumped_source, 1 - damping
    ).otherwise(0)
    new_score = F.sum(col("weight") * contribution).alias("score")

    scores = (
        transitions.filter(is_lumped_source)
        .select("target", "weight")
        .toDF("node", "score")
    )
    for iteration in range(num_iterations):
        if iteration and iteration % CHECKPOINT_INTERVAL == 0:
            scores = scratch.materialize(scores, "scores")
        scores = graph.send(scores).agg(new_score)
    original_id = substr("node", lit(len(_NODE_PREFIX) + 1))
    return scores.filter(col("node") != _LUMPED_NODE).withColumn("node", original_id)


def _lumped_transition_edges(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return edges weighted by transition probability, including those of the lumped node."""

    def add_prefix(col_name: str) -> Column:
        return concat(lit(_NODE_PREFIX), col_name).alias(col_name)

    out_weights = union_all(
        [nodes, edges.select(col("source").alias("node"), "weight")]
    )
    out_weights = scratch.materialize(
        out_weights.groupBy("node").agg(F.sum("weight").alias("out")), "nodes"
    )
    node_edges = lookup_join(
        edges, out_weights.withColumnRenamed("node", "source"), ["source"]
    ).select(
        add_prefix("source"), "target", (col("weight") / col("out")).alias("weight")
    )
    lumped_edges = out_weights.select(
        lit(_LUMPED_NODE), "node", lit(1 / max(out_weights.count(), 1))
    )

    # Every edge into a dangling node is also copied to the lumped node.
    targets = array_compact(
        array(add_prefix("target"), when(isnull("out"), _LUMPED_NODE))
    )
    target_out_weights = out_weights.withColumnRenamed("node", "target")
    transitions = lookup_join(
        node_edges.union(lumped_edges), target_out_weights, ["target"], hot_in=edges
    ).select("source", explode(targets).alias("target"), "weight")
    # A zero-weight self-loop keeps the lumped node in the graph even with no other incoming edges.
    self_loop = edges.sparkSession.range(1, numPartitions=1).select(
        *map(lit, (_LUMPED_NODE, _LUMPED_NODE, 0.0))
    )
    merged_edges = (
        transitions.union(self_loop)
        .groupBy("source", "target")
        .agg(F.sum("weight").alias("weight"))
    )
    return scratch.materialize(merged_edges, "shares")


def embed_nodes(memberships: DataFrame, dim: int, num_iterations: int) -> DataFrame:
    """Compute a unit `vector` per `node`; nodes sharing many contexts have high cosine similarity.

    `memberships` holds materialized rows of `node`, `context` and `weight`. Contexts start with
    random vectors, then nodes and contexts alternately average their neighbours. This approximates
    a spectral embedding (as in FastRP; Chen et al., 2019) without generating node pairs.
    """
    to_contexts = Graph(
        memberships.withColumnsRenamed({"node": "source", "context": "target"})
    )
    to_nodes = Graph(
        memberships.withColumnsRenamed({"context": "source", "node": "target"})
    )
    weighted_avg = build_vector(
        f"sum(weight * vector[{{i}}]) / (sum(weight) + {SMOOTHING})", dim
    )
    weighted_avg = weighted_avg.alias("vector")

    seeded = memberships.withColumn("vector", hashed_vector("context", dim))
    vectors = seeded.groupBy("node").agg(weighted_avg)
    for _ in range(num_iterations):
        vectors = to_nodes.send(to_contexts.send(vectors).agg(weighted_avg)).agg(
            weighted_avg
        )
    vectors = scratch.materialize(_normalize_vectors(vectors, dim), "vectors")

    # Mean-centre to remove the large, uninformative common component left by averaging. Subtract
    # slightly less than the mean to avoid zero vectors when all vectors are identical.
    scaled_mean = vectors.agg(
        build_vector("0.999 * coalesce(avg(vector[{i}]), 0)", dim)
    ).first()[0]
    centred = build_vector("vector[{i}] - common[{i}]", dim).alias("vector")
    return _normalize_vectors(
        vectors.withColumn("common", lit(scaled_mean)).select("node", centred), dim
    )


def _normalize_vectors(vectors: DataFrame, dim: int) -> DataFrame:
    unit_vector = build_vector("vector[{i}] / norm", dim).alias("vector")
    return vectors.withColumn("norm", norm("vector", dim)).select("node", unit_vector)
