import math
from collections import Counter

import numpy as np

from listenhouse.llm import embedding_links
from listenhouse.llm.embedding_links import link_embeddings
from tests.builders import make_df
from tests.compare import rows_of
from tests.llm.corpus import find_connected_components, with_conflicting_columns


def make_embeddings(spark, rows, element_type="double"):
    return with_conflicting_columns(
        make_df(
            spark, f"vec_id bigint, embedding array<{element_type}>", rows
        ).repartition(3)
    )


def brute_force_clusters(vectors, threshold):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= threshold
    components = find_connected_components(
        range(len(vectors)), zip(*np.triu(adjacency, 1).nonzero())
    )
    cluster_ids = {vec_id: min(component) for vec_id, component in components.items()}
    return [
        (n, adjacency[n].sum() - 1, cluster_ids[n], cluster_ids[n] == n)
        for n in range(len(vectors))
    ]


def test_matches_brute_force_on_clusters_chains_and_duplicates(spark, either_size):
    rng = np.random.default_rng(0)
    clusters = rng.normal(size=(30, 24)).repeat(12, axis=0) + 0.33 * rng.normal(
        size=(360, 24)
    )
    chain = np.cumsum(rng.normal(size=(60, 24)), axis=0)
    vectors = rng.permutation(
        np.vstack([clusters, chain, clusters[:1].repeat(200, axis=0)])
    )
    vectors = vectors.astype(np.float32)
    actual = link_embeddings(
        make_embeddings(spark, enumerate(vectors.tolist()), "float"), block_points=90
    )
    assert rows_of(actual) == brute_force_clusters(vectors.astype(np.float64), 0.9)


def test_prunes_distant_blocks_without_losing_links(spark, monkeypatch):
    vectors = np.random.default_rng(1).normal(size=(1500, 3))
    pair_counts = []
    original_join_blocks = embedding_links._join_blocks

    def spy_join_blocks(points, pairs, *args):
        pair_counts.append(pairs.count())
        return original_join_blocks(points, pairs, *args)

    monkeypatch.setattr(embedding_links, "_join_blocks", spy_join_blocks)
    embeddings = make_embeddings(spark, enumerate(vectors.tolist()))
    expected = brute_force_clusters(vectors, 0.997)
    assert rows_of(link_embeddings(embeddings, 0.997, block_points=25)) == expected
    assert rows_of(link_embeddings(embeddings, 0.997)) == expected
    assert pair_counts[0] < 0.25 * math.comb(60, 2)


def test_handles_invalid_and_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ] * 2
    rows = [
        *enumerate(invalid_vectors),
        (20, [1e-200, 1e-201]),
        (21, [1e200, 0.0]),
        *[(22, [3.0, -0.0])] * 2,
        (None, [1.0, 0.2]),
        (30, [1.0, 0.0, 0.0]),
        (31, [-1.0, 0.0]),
    ]
    assert Counter(rows_of(link_embeddings(make_embeddings(spark, rows)))) == Counter(
        [(n, 0, n, True) for n in (*range(12), 30, 31)]
        + [(n, 4, 20, n == 20) for n in (20, 21, 22, 22, None)]
    )


def test_similarity_threshold_is_inclusive(spark):
    rows = [(1, [3.0, 4.0]), (2, [0.0, 1.0]), (3, [-3.0, 3.999999])]
    assert [
        row[1] for row in rows_of(link_embeddings(make_embeddings(spark, rows), 0.8))
    ] == [1, 1, 0]


def test_handles_empty_input(spark):
    assert rows_of(link_embeddings(make_embeddings(spark, []))) == []
