"""K-nearest-neighbour search for low-dimensional vectors.

The space is partitioned at quantiles, one axis at a time, into cells of about a thousand points.
Each point first searches its own cell to get an upper bound on its neighbour distances, then
searches only the other cells within that radius. Split points are stored in DataFrames, so nothing
that grows with the input has to fit on a single machine.
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    get,
    greatest,
    inline,
    lit,
    percentile_approx,
    pmod,
    row_number,
    xxhash64,
)

from listenhouse import scratch
from listenhouse.operators.joins import lookup_join

POINTS_PER_CELL = 1024
# Splitting an axis costs a pass, so use at least this fanout unless fewer cells are needed.
MIN_FANOUT = 4
# Upper bound on the jitter added during partitioning, so that identical points can be split up.
JITTER = 1e-9
# Query points compared with a cell per block, so that the distance matrix fits in the CPU cache.
POINTS_PER_BLOCK = 64


class Level(NamedTuple):
    """One level of the partition tree: the quantile `cuts` along one axis for each `cell`."""

    axis: int
    ways: int
    cells: DataFrame


def nearest_neighbours(
    points: DataFrame,
    dim: int,
    k: int,
    radius_factor: float = 1.0,
    cell_points: int = POINTS_PER_CELL,
) -> DataFrame:
    """Find the `k` nearest neighbours for each row of `id` and `vector`.

    Returns `id`, `neighbour_rank`, `neighbour_id` and the exact `distance`. The search is exact
    when `radius_factor` is 1. A lower value searches only that fraction of the radius, and each
    result is then at most 1 / radius_factor times as far away as the true neighbour.
    """
    points = scratch.materialize(
        points.withColumn("cell", lit(0).cast("bigint")), "points"
    )
    levels, partitioned = _partition_into_cells(points, dim, cell_points)
    same_cell_queries = partitioned.withColumn("radius", lit(math.inf))
    same_cell_results = _search_cells(
        same_cell_queries, partitioned, k + 1, keep=["id", "vector", "cell"]
    )
    same_cell_results = scratch.materialize(same_cell_results, "neighbours")

    radius = coalesce(get("found", k)["distance"], lit(math.inf))
    bounds = same_cell_results.select(
        "id", col("cell").alias("own_cell"), radius.alias("radius")
    )
    probes = points.join(bounds.filter(col("radius") > 0), "id")
    probes = _route_to_cells(probes, levels, radius_factor * col("radius")).filter(
        "cell != own_cell"
    )
    cross_cell_results = _search_cells(
        probes.drop("own_cell"), same_cell_results, k, keep=["id"]
    )

    rank_window = Window.partitionBy("id").orderBy("distance", "neighbour_id")
    return (
        same_cell_results.select("id", "found")
        .unionByName(cross_cell_results)
        .select("id", inline("found"))
        .filter(col("neighbour_id") != col("id"))
        .withColumn("neighbour_rank", row_number().over(rank_window))
        .filter(col("neighbour_rank") <= k)
        .select("id", "neighbour_rank", "neighbour_id", "distance")
    )


def _partition_into_cells(
    points: DataFrame, dim: int, cell_points: int
) -> tuple[list[Level], DataFrame]:
    """Return the partition tree levels and the points with their assigned `cell`."""
    levels = []
    cells_needed = points.count() / cell_points
    for axis in range(dim):
        if cells_needed <= 1:
            break
        fanout = math.ceil(
            max(cells_needed ** (1 / (dim - axis)), min(cells_needed, MIN_FANOUT))
        )
        jitter = pmod(xxhash64("id", lit(axis)), lit(2**20)) / 2**20 * JITTER
        points = points.withColumn("_position", col("vector")[axis] + jitter)
        quantiles = percentile_approx(
            "_position", [i / fanout for i in range(1, fanout)], 1000
        )
        cells = scratch.materialize(
            points.groupBy("cell").agg(quantiles.alias("cuts")), "cuts"
        )
        above_split_flags = (
            (col("cuts")[i] < col("_position")).cast("int") for i in range(fanout - 1)
        )
        points = (
            lookup_join(points, cells, ["cell"], "inner")
            .withColumn("cell", col("cell") * fanout + sum(above_split_flags))
            .drop("cuts", "_position")
        )
        levels.append(Level(axis, fanout, cells))
        cells_needed /= fanout
    return levels, points


def _route_to_cells(
    points: DataFrame, levels: list[Level], radius: Column
) -> DataFrame:
    """Replicate each point from the root cell to every leaf `cell` within `radius` of it."""
    routed = points.withColumn("_slack", radius * radius)
    for axis, fanout, cells in levels:
        coord = col("vector")[axis]
        child_index = col("_part")
        lower_gap = get("cuts", child_index - 1) - JITTER - coord
        upper_gap = coord - get("cuts", child_index)
        axis_distance = greatest(lower_gap, upper_gap, lit(0.0))
        routed = (
            lookup_join(routed, cells, ["cell"], "inner")
            .withColumn("_part", explode(lit(list(range(fanout)))))
            .withColumn("_slack", col("_slack") - axis_distance * axis_distance)
            .filter(col("_slack") >= 0)
            .withColumn("cell", col("cell") * fanout + child_index)
            .drop("cuts", "_part")
        )
    return routed.drop("_slack")


def _search_cells(
    queries: DataFrame, points: DataFrame, k: int, keep: list[str]
) -> DataFrame:
    """Find up to `k` nearest points in each query's `cell` that are within its `radius`.

    Returns the `keep` columns and `found`, sorted by distance. Queries with no match are dropped.
    """

    def search_cell(query_table: pa.Table, point_table: pa.Table) -> pa.Table:
        def to_matrix(table: pa.Table) -> np.ndarray:
            return (
                table["vector"]
                .combine_chunks()
                .flatten()
                .to_numpy()
                .reshape(len(table), -1)
            )

        cell_k = min(k, len(point_table))
        indices = np.empty((len(query_table), cell_k), int)
        distances = np.empty((len(query_table), cell_k))
        if indices.size:
            query_vectors = to_matrix(query_table)
            point_vectors = to_matrix(point_table)
            half_squared_norms = (point_vectors**2).sum(axis=1) / 2
            for start in range(0, len(query_vectors), POINTS_PER_BLOCK):
                block = slice(start, start + POINTS_PER_BLOCK)
                scores = half_squared_norms - query_vectors[block] @ point_vectors.T
                for rank in range(cell_k):
                    indices[block, rank] = scores.argmin(axis=1)
                    scores[np.arange(len(scores)), indices[block, rank]] = np.inf
            distances = np.linalg.norm(
                query_vectors[:, None] - point_vectors[indices], axis=2
            )
            indices = np.take_along_axis(indices, distances.argsort(axis=1), axis=1)
            distances.sort(axis=1)

        in_radius = distances < query_table["radius"].to_numpy()[:, None]
        columns = distances[in_radius], point_table["id"].combine_chunks().take(
            indices[in_radius]
        )
        neighbours = pa.StructArray.from_arrays(columns, ["distance", "neighbour_id"])
        offsets = pa.array(np.append(0, in_radius.sum(axis=1).cumsum()), pa.int32())
        neighbour_lists = pa.ListArray.from_arrays(offsets, neighbours)
        return (
            query_table.select(keep)
            .append_column("found", neighbour_lists)
            .filter(in_radius.any(axis=1))
        )

    placeholder = lit(None).cast(
        "array<struct<distance: double, neighbour_id: string>>"
    )
    schema = queries.select(*keep, placeholder.alias("found")).schema.toNullable()
    # Both sides may share lineage, so re-alias the columns to avoid ambiguity in the cogroup.
    points = points.select(
        *(col(name).alias(name) for name in ("cell", "id", "vector"))
    )
    return (
        queries.groupBy("cell")
        .cogroup(points.groupBy("cell"))
        .applyInArrow(search_cell, schema)
    )
