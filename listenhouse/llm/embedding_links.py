"""Find near-duplicate embeddings with the epsilon grid order join (Böhm et al., 2001).

Unit vectors that meet a cosine similarity threshold lie within a distance epsilon, as do their
projections onto any axes. Vectors are sorted by their cell in an epsilon-wide grid on the leading
principal axes. Two intervals of this order are joined by recursive splitting, and pruned if their
bounding boxes are more than epsilon apart. Spark runs the recursion down to blocks, and each task
continues it within a block pair. The join is exact, but pruning depends on the data: almost nothing
can be pruned when vectors are spread evenly over many dimensions.
"""

import math
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    coalesce,
    col,
    count,
    exists,
    explode,
    expr,
    first,
    floor,
    forall,
    get,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    shiftright,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from listenhouse import scratch
from listenhouse.llm.arrays import concat_ranges
from listenhouse.llm.documents import in_steps
from listenhouse.operators.components import connected_components, spanning_edges
from listenhouse.operators.joins import lookup_join

GRID_AXES = 8
# PCA uses at most this many leading dimensions, which bounds the size of the covariance matrix.
MAX_COMPONENTS = 1024
BLOCK_POINTS = 4096
# Block intervals are split `FAN_OUT` ways. Point intervals are halved down to `LEAF_POINTS`.
FAN_OUT = 16
LEAF_POINTS = 512
# Added to epsilon so that rounding errors never prune a pair exactly at the threshold.
TOLERANCE = 1e-6
# Number of low bits of `monotonically_increasing_id` that hold the row index within a partition.
ROW_ID_BITS = 33


@in_steps
def link_embeddings(
    embeddings: DataFrame, cosine: float = 0.9, block_points: int = BLOCK_POINTS
) -> DataFrame:
    """Link rows (`vec_id`, `embedding`) whose double-precision cosine similarity is >= `cosine`.

    Returns each row's `vec_id`, its number of links to other rows (`n_links`), the smallest id in
    its connected component (`component_id`), and whether the row has that id (`kept`). Vectors that
    are null, empty or zero, or contain a null or non-finite value, are never linked, nor are
    vectors of different dimensions. Duplicate rows link to each other. `component_id` is null only
    if all ids in the component are null. Other columns are ignored; empty input returns no rows.
    """
    vector = col("embedding")
    is_valid = forall(vector, lambda value: F.abs(value) < math.inf) & exists(
        vector, lambda value: value != 0
    )
    digest = struct(
        xxhash64(vector).alias("one"), xxhash64(lit(1), vector).alias("other")
    )
    hashed = embeddings.select("vec_id", vector, when(is_valid, digest).alias("digest"))
    deduplicated = (
        hashed.filter("digest IS NOT NULL")
        .groupBy("digest")
        .agg(
            first(vector).alias("embedding"),
            count("*").alias("copies"),
            F.min("vec_id").alias("first_id"),
        )
    )
    epsilon = math.sqrt(2 - 2 * cosine) + TOLERANCE
    points = _with_grid_order(scratch.materialize(deduplicated, "vectors"), epsilon)
    points = points.withColumn("block", expr(f"point div {block_points}"))
    links = _join_blocks(
        points, _find_candidate_block_pairs(points, epsilon), cosine, epsilon
    )
    summary = _summarize_links(points, scratch.materialize(links, "links"))

    component_id = coalesce("component_id", "vec_id")
    invalid_rows = hashed.filter("digest IS NULL").select("vec_id")
    return (
        lookup_join(
            hashed.filter("digest IS NOT NULL").drop("embedding"), summary, ["digest"]
        )
        .unionByName(invalid_rows, allowMissingColumns=True)
        .select(
            "vec_id",
            coalesce("n_links", lit(0)).alias("n_links"),
            component_id.alias("component_id"),
            col("vec_id").eqNullSafe(component_id).alias("kept"),
        )
    )


def _with_grid_order(vectors: DataFrame, epsilon: float) -> DataFrame:
    """Add each vector's PCA projection (`position`) and its rank in grid order (`point`)."""
    num_dims = min(
        vectors.agg(F.max(size("embedding"))).first()[0] or 1, MAX_COMPONENTS
    )
    axes = _principal_axes(vectors, num_dims)

    @arrow_udf("array<double>")
    def project(embeddings: pa.Array) -> pa.Array:
        return pa.array(
            list(_unit_rows(embeddings, num_dims) @ axes), pa.list_(pa.float64())
        )

    cell = transform("position", lambda value: floor(value / epsilon))
    ordered = vectors.withColumn("position", project("embedding")).orderBy(
        cell, "position"
    )
    ordered = ordered.withColumn("row", monotonically_increasing_id())
    ordered = scratch.materialize(ordered, "grid-order")

    partition_id = shiftright("row", ROW_ID_BITS).cast("int")
    row_counts = dict(ordered.groupBy(partition_id).count().collect())
    offsets = accumulate(
        row_counts.get(i, 0) for i in range(max(row_counts, default=0))
    )
    rank = lit([0, *offsets])[partition_id] + col("row") % (1 << ROW_ID_BITS)
    return ordered.withColumn("point", rank).drop("row")


def _principal_axes(vectors: DataFrame, num_dims: int) -> np.ndarray:
    """Return the leading principal axes of the normalized vectors as orthonormal columns."""

    def sum_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        moments = np.zeros((num_dims + 1, num_dims + 1))
        for batch in filter(len, batches):
            normalized = _unit_rows(batch["embedding"], num_dims)
            normalized = np.column_stack([np.ones(len(normalized)), normalized])
            moments += normalized.T @ normalized
        entries = np.flatnonzero(np.tril(moments))
        yield pa.record_batch({"entry": entries, "moment": moments.flat[entries]})

    partial_sums = vectors.select("embedding").mapInArrow(
        sum_moments, "entry bigint, moment double"
    )
    totals = (
        partial_sums.groupBy("entry").agg(F.sum("moment").alias("moment")).toArrow()
    )
    moments = np.zeros((num_dims + 1, num_dims + 1))
    moments.flat[totals["entry"].to_numpy()] = totals["moment"].to_numpy()
    sums = moments[1:, 0]
    scatter = moments[1:, 1:] - np.outer(sums, sums) / max(moments[0, 0], 1)
    return np.linalg.eigh(scatter, "L")[1][:, ::-1][:, :GRID_AXES]


def _find_candidate_block_pairs(points: DataFrame, epsilon: float) -> DataFrame:
    """Return the block pairs (`one` <= `other`) that may contain a link, pruning top-down."""
    levels = [
        scratch.materialize(
            _bounding_boxes(points, "block", "position", "position"), "boxes"
        )
    ]
    num_intervals = levels[0].count()
    while num_intervals > FAN_OUT:
        parent_boxes = _bounding_boxes(
            levels[-1], f"number div {FAN_OUT}", "low", "high"
        )
        levels.append(scratch.materialize(parent_boxes, "boxes"))
        num_intervals = math.ceil(num_intervals / FAN_OUT)

    def axis_distance(axis: int) -> Column:
        low = greatest(get("one_low", axis), get("other_low", axis))
        high = least(get("one_high", axis), get("other_high", axis))
        return greatest(low - high, lit(0.0))

    pairs = points.sparkSession.range(1).selectExpr("id AS one", "id AS other")
    for boxes in reversed(levels):
        for side in ("one", "other"):
            children = sequence(col(side) * FAN_OUT, (col(side) + 1) * FAN_OUT - 1)
            pairs = pairs.withColumn(side, explode(children))
            pairs = pairs.join(boxes.toDF(side, f"{side}_low", f"{side}_high"), side)
        within_epsilon = (
            sum(axis_distance(axis) ** 2 for axis in range(GRID_AXES)) <= epsilon**2
        )
        pairs = (
            pairs.filter("one <= other").filter(within_epsilon).select("one", "other")
        )
        pairs = scratch.materialize(pairs, "interval-pairs")
    return pairs


def _bounding_boxes(
    df: DataFrame, group_expr: str, low_col: str, high_col: str
) -> DataFrame:
    return df.groupBy(expr(group_expr).alias("number")).agg(
        array(*(F.min(get(low_col, axis)) for axis in range(GRID_AXES))).alias("low"),
        array(*(F.max(get(high_col, axis)) for axis in range(GRID_AXES))).alias("high"),
    )


def _join_blocks(
    points: DataFrame, pairs: DataFrame, cosine: float, epsilon: float
) -> DataFrame:
    """Return partial `links` counts per `point`, plus spanning edges (`point`, `partner`)."""

    def join_block_pair(blocks: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        link_rows = []
        table = table.sort_by("point")
        lengths = pc.list_value_length(table["embedding"])
        for length in lengths.unique():
            same_length = table.filter(pc.equal(lengths, length))
            sides = [
                same_length.filter(pc.equal(same_length["block"], block))
                for block in blocks
            ]
            if all(sides):
                link_rows += _join_intervals(*map(_Interval.of, sides), cosine, epsilon)
        columns = [
            pa.array([row[field] for row in link_rows], pa.int64())
            for field in range(3)
        ]
        return pa.table(columns, ["point", "links", "partner"])

    pair_blocks = pairs.withColumn(
        "block", explode(array_distinct(array("one", "other")))
    )
    return (
        points.select("block", "point", "copies", "position", "embedding")
        .join(pair_blocks, "block")
        .groupBy("one", "other")
        .applyInArrow(join_block_pair, "point bigint, links bigint, partner bigint")
    )


class _Interval:
    """A contiguous range of points in grid order."""

    def __init__(self, *columns: np.ndarray):
        self._columns = (
            self.points,
            self.copies,
            self.positions,
            self.vectors,
            self.norms,
        ) = columns

    @classmethod
    def of(cls, table: pa.Table) -> "_Interval":
        vectors = _scaled_rows(table["embedding"].combine_chunks())
        positions = (
            pc.list_flatten(table["position"]).to_numpy().reshape(len(table), -1)
        )
        points = table["point"].to_numpy()
        copies = table["copies"].to_numpy()
        return cls(points, copies, positions, vectors, np.linalg.norm(vectors, axis=1))

    def __len__(self) -> int:
        return len(self.points)

    def halves(self) -> list["_Interval"]:
        return [
            _Interval(*half)
            for half in zip(*(np.array_split(c, 2) for c in self._columns))
        ]

    def distance(self, other: "_Interval") -> float:
        """Return the distance between bounding boxes, a lower bound for any pair of points."""
        low = np.maximum(self.positions.min(axis=0), other.positions.min(axis=0))
        high = np.minimum(self.positions.max(axis=0), other.positions.max(axis=0))
        return float(np.linalg.norm(np.maximum(low - high, 0)))


def _join_intervals(
    left: _Interval, right: _Interval, cosine: float, epsilon: float
) -> Iterator[tuple[int, int, int | None]]:
    """Yield `_join_blocks` rows for links from points in `left` to later points in `right`."""
    if left.points[0] >= right.points[-1] or left.distance(right) > epsilon:
        return
    if max(len(left), len(right)) > LEAF_POINTS:
        split_left = len(left) >= len(right)
        for half in (left if split_left else right).halves():
            pair = (half, right) if split_left else (left, half)
            yield from _join_intervals(*pair, cosine, epsilon)
        return

    adjacency = (
        left.vectors @ right.vectors.T / np.outer(left.norms, right.norms) >= cosine
    )
    linked_rows = adjacency.any(axis=1).nonzero()[0]
    points = left.points[linked_rows]
    copies = left.copies[linked_rows]
    adjacency = adjacency[linked_rows] & (points[:, None] < right.points)
    for endpoints, counts in (
        (points, adjacency @ right.copies),
        (right.points, copies @ adjacency),
    ):
        yield from ((endpoints[i], counts[i], None) for i in counts.nonzero()[0])
    for row, column in spanning_edges(adjacency, len(right)):
        yield points[row], 0, right.points[column]


def _summarize_links(points: DataFrame, links: DataFrame) -> DataFrame:
    """Return `n_links` and `component_id` for each distinct vector, keyed by `digest`."""
    edges = (
        links.filter("partner IS NOT NULL")
        .select("point", "partner")
        .toDF("one", "other")
    )
    labelled = (
        points.join(
            links.groupBy("point").agg(F.sum("links").alias("links")), "point", "left"
        )
        .join(connected_components(edges).toDF("point", "component"), "point", "left")
        .select(
            "digest",
            "first_id",
            (coalesce("links", lit(0)) + col("copies") - 1).alias("n_links"),
            coalesce("component", "point").alias("component"),
        )
    )
    labelled = scratch.materialize(labelled, "labelled-vectors")
    min_ids = labelled.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return lookup_join(labelled, min_ids, ["component"]).select(
        "digest", "n_links", "component_id"
    )


def _scaled_values(embeddings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and each vector's dimension.

    Each vector is scaled by a power of two to avoid overflow and underflow when squaring.
    """
    values = pc.list_flatten(embeddings).to_numpy().astype(np.float64)
    lengths = pc.list_value_length(embeddings).to_numpy().astype(np.int64)
    max_abs = np.maximum.reduceat(np.abs(values), np.cumsum(lengths) - lengths)
    return np.ldexp(values, -np.frexp(max_abs)[1].repeat(lengths)), lengths


def _scaled_rows(embeddings: pa.Array) -> np.ndarray:
    return _scaled_values(embeddings)[0].reshape(len(embeddings), -1)


def _unit_rows(embeddings: pa.Array, num_dims: int) -> np.ndarray:
    """L2-normalize vectors, then truncate or pad to `num_dims`, which never increases distances."""
    values, lengths = _scaled_values(embeddings)
    rows = np.arange(len(lengths)).repeat(lengths)
    columns = concat_ranges(0, lengths)
    values /= np.sqrt(np.bincount(rows, values**2))[rows]
    normalized = np.zeros((len(lengths), num_dims))
    in_bounds = columns < num_dims
    normalized[rows[in_bounds], columns[in_bounds]] = values[in_bounds]
    return normalized
