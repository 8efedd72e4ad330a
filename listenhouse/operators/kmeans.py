"""Deterministic k-means over rows of `id` and `vector`, independent of partitioning.

MLlib initializes centres from a random sample of each partition, so its clusters depend on file
layout. Here k-means|| (Bahmani et al., 2012) samples candidates from all points by hashing their
ids. Several initializations are built from those, and the cost over all points selects the best.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    col,
    count,
    lit,
    log,
    shiftrightunsigned,
    try_divide,
    xxhash64,
)

from listenhouse.functions.vectors import build_vector

# Number of k-means|| sampling rounds, and candidates sampled per cluster in each round.
INIT_STEPS = 4
CANDIDATES_PER_CLUSTER = 8
NUM_RESTARTS = 16
# Stop once an iteration reduces the sum of squared distances by less than this fraction.
TOLERANCE = 1e-4
MAX_ITERATIONS = 500


class ConvergenceError(RuntimeError):
    """Raised when k-means does not converge within the iteration limit."""


def fit_centres(
    points: DataFrame, k: int, most_passes: int = MAX_ITERATIONS
) -> np.ndarray:
    """Fit `k` cluster centres, or one per distinct point if there are fewer than `k`."""
    candidates = _sample_candidates(points, k)
    if not candidates.size:
        return candidates
    counts = dict(
        points.groupBy(nearest_centre(col("vector"), candidates)).count().collect()
    )
    weights = np.array([counts.get(i, 0) for i in range(len(candidates))])
    rng = np.random.default_rng(0)
    initializations = [
        _init_centres(candidates, weights, k, rng) for _ in range(NUM_RESTARTS)
    ]
    # Round for determinism: the last digits of a floating-point mean depend on row order.
    costs = np.round(
        points.agg(*(avg(_squared_distance(init)) for init in initializations)).first(),
        9,
    )
    centres = initializations[costs.argmin()]

    mean_vector = build_vector("avg(vector[{i}])", centres.shape[1])
    for _ in range(most_passes):
        clusters = points.groupBy(nearest_centre(col("vector"), centres))
        cluster_ids, sizes, means = map(
            list, zip(*clusters.agg(count("*"), mean_vector).collect())
        )
        means = np.round(means, 9)
        centre_shift = np.average(
            ((centres[cluster_ids] - means) ** 2).sum(axis=1), weights=sizes
        )
        centres[cluster_ids] = means
        if centre_shift <= TOLERANCE * costs.min():
            return centres
    raise ConvergenceError(f"k-means did not settle within {most_passes} passes")


def nearest_centre(vector: Column, centres: np.ndarray) -> Column:
    """Return the index of the centre nearest to `vector`."""

    @arrow_udf("int")
    def predict_cluster(vectors: pa.Array) -> pa.Array:
        points = vectors.flatten().to_numpy().reshape(-1, centres.shape[1])
        return pa.array(_assign_clusters(points, centres), pa.int32())

    return predict_cluster(vector)


def _squared_distance(centres: np.ndarray) -> Column:
    @arrow_udf("double")
    def compute_cost(vectors: pa.Array) -> pa.Array:
        points = vectors.flatten().to_numpy().reshape(-1, centres.shape[1])
        return pa.array(
            ((points - centres[_assign_clusters(points, centres)]) ** 2).sum(axis=1)
        )

    return compute_cost("vector")


def _assign_clusters(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((centres**2).sum(axis=1) / 2 - points @ centres.T).argmin(axis=1)


def _sample_candidates(points: DataFrame, k: int) -> np.ndarray:
    """Sample distinct points, first uniformly, then by squared distance to the nearest sample."""
    candidates = []
    for step in range(INIT_STEPS):
        weight = _squared_distance(np.array(candidates)) if candidates else lit(1.0)
        # Weighted sampling without replacement: take the smallest values of Exp(1) / weight.
        exp_variate = -log(
            (shiftrightunsigned(xxhash64("id", lit(step)), 12) + 0.5) / 2.0**52
        )
        scored = points.withColumn("time", try_divide(exp_variate, weight)).dropna(
            subset="time"
        )
        sample = scored.orderBy("time", "id").head(CANDIDATES_PER_CLUSTER * k)
        candidates += [row.vector for row in sample]
    return np.unique(candidates, axis=0) if candidates else np.empty((0, 0))


def _init_centres(
    candidates: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Run k-means++ and then k-means on the candidates, weighted by their point counts."""
    seeds = []
    distances = np.full(len(candidates), np.inf)
    while (
        len(seeds) < k
        and (sampling_weights := weights * distances if seeds else weights).any()
    ):
        seeds.append(
            rng.choice(candidates, p=sampling_weights / sampling_weights.sum())
        )
        distances = np.minimum(distances, ((candidates - seeds[-1]) ** 2).sum(axis=1))

    centres, cost = np.array(seeds), np.inf
    while True:
        labels = _assign_clusters(candidates, centres)
        member_weights = np.eye(len(centres))[labels].T * weights
        sizes = member_weights.sum(axis=1, keepdims=True)
        centres = np.where(
            sizes > 0, member_weights @ candidates / np.maximum(sizes, 1), centres
        )
        prev_cost = cost
        cost = weights @ ((candidates - centres[labels]) ** 2).sum(axis=1)
        if cost >= prev_cost:
            return centres
