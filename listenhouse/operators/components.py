"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

import math
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, struct, xxhash64

from listenhouse import scratch
from listenhouse.operators.joins import lookup_join

# Number of edges a task buffers in memory at a time.
EDGE_BATCH_SIZE = 500_000


def connected_components(
    edges: DataFrame, edges_at_once: int = EDGE_BATCH_SIZE
) -> DataFrame:
    """Label each `node` in `edges` (`one`, `other`) with its connected `component`.

    Node ids are strings or numbers, and a component is identified by one of its nodes. Each
    iteration merges every node into a connected node and drops the resulting self-loops. The
    graph shrinks by a constant factor regardless of topology, so even a long chain converges in
    a few iterations.
    """
    mappings = []
    for iteration in count():
        edges = scratch.materialize(edges.select("one", "other"), "edges")
        num_partitions = max(math.ceil(edges.count() / edges_at_once), 1)
        mapping = _merge_within_tasks(
            edges.coalesce(num_partitions), edges_at_once, seed=iteration
        )
        if num_partitions == 1:
            break
        lowest_ranked = mapping.groupBy("node").agg(
            F.min(struct("rank", "component")).alias("lowest")
        )
        mapping = scratch.materialize(
            lowest_ranked.select("node", "lowest.component"), "merges"
        )
        mappings.append(mapping)
        relabelled = _relabel_nodes(
            _relabel_nodes(edges, "one", mapping, edges), "other", mapping, edges
        )
        contracted_edges = relabelled.filter(col("one") != col("other")).select(
            least("one", "other").alias("one"), greatest("one", "other").alias("other")
        )
        edges = contracted_edges.distinct()

    components = scratch.materialize(mapping.drop("rank"), "components")
    for prev_mapping in reversed(mappings):
        components = _relabel_nodes(prev_mapping, "component", components, prev_mapping)
        components = scratch.materialize(components, "components")
    return components.select("node", "component")


def spanning_edges(
    adjacency_rows: Iterator[np.ndarray], num_columns: int
) -> Iterator[tuple[int, int]]:
    """Yield the (row, column) edges of a spanning forest of a boolean biadjacency matrix."""
    roots = np.arange(num_columns)
    for row, is_adjacent in enumerate(adjacency_rows):
        adjacent_roots = roots[is_adjacent]
        if adjacent_roots.size:
            merge_mask = np.bincount(adjacent_roots, minlength=num_columns) > 0
            roots[merge_mask[roots]] = adjacent_roots[0]
            yield from ((row, column) for column in merge_mask.nonzero()[0].tolist())


def _relabel_nodes(
    df: DataFrame, node_column: str, mapping: DataFrame, hot_in: DataFrame
) -> DataFrame:
    lookup = mapping.select(
        col("node").alias(node_column), col("component").alias("_into")
    )
    joined = lookup_join(df, lookup, [node_column], hot_in=hot_in)
    return joined.withColumn(node_column, coalesce("_into", node_column)).drop("_into")


def _merge_within_tasks(edges: DataFrame, edges_at_once: int, seed: int) -> DataFrame:
    """Map each node to the connected node with the lowest random rank within each edge batch."""

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in filter(len, batches):
            buffer.append(batch)
            if sum(map(len, buffer)) >= edges_at_once:
                yield _merge_edges(pa.Table.from_batches(buffer))
                buffer = []
        if buffer:
            yield _merge_edges(pa.Table.from_batches(buffer))

    node_type = edges.schema["one"].dataType.simpleString()
    ranks = (xxhash64(lit(seed), endpoint) for endpoint in ("one", "other"))
    return edges.select("one", "other", *ranks).mapInArrow(
        merge_partition, f"node {node_type}, rank bigint, component {node_type}"
    )


def _merge_edges(edges: pa.Table) -> pa.RecordBatch:
    source, target, source_rank, target_rank = edges.columns
    endpoints = (
        pa.chunked_array(source.chunks + target.chunks)
        .combine_chunks()
        .dictionary_encode()
    )
    nodes = endpoints.dictionary
    node_indices = endpoints.indices.to_numpy()
    ranks = np.empty(len(nodes), np.int64)
    ranks[node_indices] = np.concatenate([source_rank, target_rank])
    rank_order = np.argsort(ranks)
    edge_index = np.argsort(rank_order)[node_indices].reshape(2, -1)

    # Union-find on rank-ordered indices: attach roots to lower-ranked roots, then compress paths.
    parents = np.arange(len(nodes))
    while (edge_index := edge_index[:, edge_index[0] != edge_index[1]]).size:
        np.minimum.at(parents, edge_index.max(axis=0), edge_index.min(axis=0))
        while not np.array_equal(parents, grandparents := parents[parents]):
            parents = grandparents
        edge_index = parents[edge_index]
    roots = rank_order[parents]
    columns = nodes.take(rank_order), ranks[roots], nodes.take(roots)
    return pa.record_batch(list(columns), names=["node", "rank", "component"])
