from collections import Counter, defaultdict
from datetime import date, timedelta
from random import Random

import numpy as np
import pytest

from listenhouse.models import queries, recommendations, scenes
from listenhouse.operators.components import connected_components
from listenhouse.sources.dataset import Dataset
from tests.builders import NOON, make_df
from tests.compare import rows_of, select
from tests.settings import LARGE_DATA_CONF, settings

LISTEN_SCHEMA = "listener_id long, played_at timestamp_ntz, artist_id string"


def brute_force_components(edges):
    """Map each node to the set of nodes in its connected component, using brute force."""
    components = {}
    for src, dst in edges:
        merged = components.get(src, {src}) | components.get(dst, {dst})
        components.update(dict.fromkeys(merged, merged))
    return components


@pytest.mark.parametrize(
    ("data", "plans"), [("sample", {}), ("awkward_data", LARGE_DATA_CONF)]
)
def test_pagerank_scores_match_dense_power_iteration(spark, request, data, plans):
    folder = request.getfixturevalue(data)
    listens = sorted(select(folder, "FROM artist_listens"))
    artists = sorted({artist for *_, artist in listens})
    transitions = np.zeros((len(artists), len(artists)))
    for (listener, played_at, src), (next_listener, next_played_at, dst) in zip(
        listens, listens[1:]
    ):
        if (
            listener == next_listener
            and src != dst
            and next_played_at - played_at <= timedelta(minutes=30)
        ):
            transitions[artists.index(src), artists.index(dst)] += 1
    transitions[transitions.sum(axis=1) == 0] = 1
    scores = np.full(len(artists), 1 / len(artists))
    for _ in range(20):
        scores = (
            0.15 / len(artists)
            + 0.85 * (scores / transitions.sum(axis=1)) @ transitions
        )

    with settings(spark, plans):
        actual = rows_of(queries.rank_artists_by_flow(spark, folder))
    assert [artist for artist, _ in actual] == artists
    np.testing.assert_allclose([score for _, score in actual], scores, rtol=1e-11)


def test_collaboration_groups_match_brute_force(spark, sample):
    sql = "SELECT DISTINCT album.id, unnest(album.artists).id FROM items WHERE album.id IS NOT NULL"
    edges = [
        ((album,), artist)
        for album, artist in select(sample, sql)
        if artist is not None
    ]
    components = brute_force_components(edges)
    expected = set()
    for _, artist in edges:
        members = [node for node in components[artist] if isinstance(node, str)]
        expected.add((artist, min(members), len(members)))
    assert rows_of(queries.artist_collaboration_groups(spark, sample)) == sorted(
        expected
    )


def test_connected_components_merges_chain_and_star_graphs_across_tasks(
    spark, as_if_large
):
    chain = [(f"c{n}", f"c{n + 1}") for n in range(600)]
    star = [("", f"s{n}") for n in range(300)]
    edges = Random(3).sample([*chain, *star, ("alone", "alone")], 901)
    edges_df = make_df(spark, "one string, other string", edges)
    actual = defaultdict(set)
    for node, component in connected_components(edges_df, edges_at_once=100).collect():
        actual[component].add(node)
    expected = brute_force_components(edges)
    assert set(map(frozenset, actual.values())) == set(
        map(frozenset, expected.values())
    )


@pytest.fixture(scope="module")
def planted():
    """Generate listens for five scenes of 30 artists, plus a hub artist and a hub listener."""
    rng = Random(5)
    artists = [f"{scene}{index:02}" for scene in "abcde" for index in range(30)]
    listen_pairs = [(0, artist) for artist in artists]
    for listener in range(1, 201):
        scene_artists = artists[listener % 5 * 30 :][:30]
        sampled_artists = [*rng.sample(scene_artists, 10), rng.choice(artists), "star"]
        listen_pairs += [(listener, artist) for artist in sampled_artists]
    return [
        (listener_id, NOON + timedelta(minutes=n), artist)
        for n, (listener_id, artist) in enumerate(listen_pairs)
    ]


def test_find_scenes_recovers_planted_communities(spark, planted):
    actual = rows_of(scenes.find_scenes(make_df(spark, LISTEN_SCHEMA, planted)))
    sizes = Counter(scene for _, scene, _ in actual)
    assert len(actual) == 151
    assert all(
        scene == f"{artist[0]}00" for artist, scene, _ in actual if artist != "star"
    )
    assert all(size == sizes[scene] for _, scene, size in actual)


def make_community_listens(spark, num_scenes):
    """Generate listens for scenes of 20 artists and 30 listeners, plus a hub artist and listener."""
    rng = Random(num_scenes)
    listen_pairs = [
        (-1, f"{scene}/{artist}") for scene in range(num_scenes) for artist in range(20)
    ]
    listen_pairs.append((-1, "star"))
    for listener in range(30 * num_scenes):
        scene_artists = (
            f"{listener // 30}/{artist}" for artist in rng.sample(range(20), 10)
        )
        listen_pairs += [(listener, artist) for artist in (*scene_artists, "star")]
    return make_df(
        spark,
        LISTEN_SCHEMA,
        [(listener_id, NOON, artist) for listener_id, artist in listen_pairs],
    )


def test_find_scenes_separates_1000_planted_communities(spark):
    actual = rows_of(scenes.find_scenes(make_community_listens(spark, 1000)))
    assert all(scene == f"{artist.split('/')[0]}/0" for artist, scene, _ in actual[:-1])
    assert len(actual) == 20_001


def test_recommendations_come_from_listeners_own_community(spark):
    recs = rows_of(recommendations.recommend(make_community_listens(spark, 200)))
    in_own_scene = [
        artist.startswith(f"{listener // 30}/") for listener, _, artist in recs
    ]
    assert len(in_own_scene) == 60_000 and np.mean(in_own_scene) > 0.99


def test_assigns_each_artist_to_one_scene_on_edge_case_data(spark, awkward_data):
    actual = rows_of(queries.find_artist_scenes(spark, awkward_data))
    members = defaultdict(list)
    for artist, scene, _ in actual:
        members[scene].append(artist)
    expected_artists = select(
        awkward_data, "SELECT DISTINCT artist_id FROM artist_listens ORDER BY 1"
    )
    assert [row[:1] for row in actual] == expected_artists
    assert all(
        row[1:] == (min(members[row[1]]), len(members[row[1]])) for row in actual
    )


def test_single_listen_yields_one_scene_and_no_recommendations(spark):
    listens = make_df(spark, LISTEN_SCHEMA, [(1, NOON, "only")])
    assert rows_of(scenes.find_scenes(listens)) == [("only", "only", 1)]
    assert rows_of(recommendations.recommend(listens)) == []


def test_recommendations_match_brute_force_regardless_of_partitioning(spark, planted):
    listens = make_df(spark, LISTEN_SCHEMA, planted)
    communities = dict(
        scenes.find_artist_communities(
            scenes.count_listener_artist_listens(listens)
        ).collect()
    )
    listen_pairs = {(listener, artist) for listener, _, artist in planted}
    listener_counts = Counter(artist for _, artist in listen_pairs)
    community_totals = Counter(communities[artist] for _, artist in listen_pairs)
    affinity = Counter(
        (listener, communities[artist]) for listener, artist in listen_pairs
    )

    def score(listener, artist):
        community = communities[artist]
        return max(
            affinity[listener, community]
            * (listener_counts[artist] / community_totals[community]),
            recommendations.GLOBAL_WEIGHT
            * (listener_counts[artist] / len(listen_pairs)),
        )

    expected = []
    for listener in range(201):
        candidates = sorted(
            (-score(listener, a), a)
            for a in listener_counts
            if (listener, a) not in listen_pairs
        )
        expected += [
            (listener, rank, a) for rank, (_, a) in enumerate(candidates[:10], start=1)
        ]
    with settings(spark, LARGE_DATA_CONF):
        reordered = make_df(spark, LISTEN_SCHEMA, planted[::-1])
        assert rows_of(recommendations.recommend(reordered)) == expected


def test_most_popular_matches_reference_sql(spark, awkward_data):
    sql = """SELECT listener_id, row_number() OVER best AS pick_rank, artist_id
             FROM (SELECT DISTINCT listener_id FROM artist_listens) l,
                  (SELECT artist_id, count(DISTINCT listener_id) AS n
                   FROM artist_listens GROUP BY 1)
             WHERE (listener_id, artist_id)
                   NOT IN (SELECT (listener_id, artist_id) FROM artist_listens)
             WINDOW best AS (PARTITION BY listener_id ORDER BY n DESC, artist_id)
             QUALIFY pick_rank <= 3"""
    recs = recommendations.most_popular(
        Dataset(spark, awkward_data).artist_listens(), picks=3
    )
    assert rows_of(recs) == sorted(select(awkward_data, sql))


def test_hits_count_recommendations_played_on_or_after_cutoff(spark, awkward_data):
    cutoff_date = date(2024, 3, 10)
    sql = f"SELECT listener_id, artist_id FROM artist_listens WHERE played_at >= '{cutoff_date}'"
    recs = rows_of(
        queries.recommend_artists(spark, awkward_data, cutoff_date).drop("pick_rank")
    )
    hits = set(recs) & set(select(awkward_data, sql))
    metrics, _ = rows_of(
        queries.measure_recommendations(spark, awkward_data, cutoff_date)
    )
    assert hits and metrics == ("circles", len(recs), len(hits))


def test_recommendations_outperform_popularity_baseline(spark, large_sample):
    community_metrics, baseline_metrics = rows_of(
        queries.measure_recommendations(spark, large_sample)
    )
    assert community_metrics[1] == baseline_metrics[1]
    assert community_metrics[2] > 1.3 * baseline_metrics[2]
