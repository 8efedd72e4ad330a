from datetime import timedelta
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, md5, pmod, when, xxhash64

from listenhouse.entities import PLAY
from listenhouse.models import energy, queries, tracks
from listenhouse.operators.features import audio_feature_vectors
from listenhouse.operators.kmeans import ConvergenceError, fit_centres
from listenhouse.operators.neighbours import nearest_neighbours
from listenhouse.schemas import LOOKUPS, UNIT_FEATURES
from listenhouse.sources.dataset import Dataset
from tests.builders import NOON, make_df, item, make_lookup, page, write_dataset
from tests.compare import rows_of, select
from tests.settings import LARGE_DATA_CONF, settings

POINT_SCHEMA = "id string, vector array<double>"


def load_feature_vectors(folder):
    in_range = " AND ".join(f"{name} BETWEEN 0 AND 1" for name in UNIT_FEATURES)
    sql = f"SELECT track_id, [{', '.join(UNIT_FEATURES)}] FROM current_features WHERE {in_range}"
    return dict(sorted(select(folder, sql)))


def compute_neighbour_recall(neighbour_rows, points, k=5):
    """Validate the neighbour rows and return their recall@k against a brute-force search."""
    index_by_id = {point_id: index for index, point_id in enumerate(sorted(points))}
    vectors, k = np.array([points[point_id] for point_id in index_by_id]), min(
        k, len(points) - 1
    )
    assert [row[:2] for row in neighbour_rows] == [
        (point_id, n + 1) for point_id in index_by_id for n in range(k)
    ]
    true_positives = 0
    for query_index in range(len(index_by_id)):
        rows = neighbour_rows[query_index * k : (query_index + 1) * k]
        neighbour_indices = [index_by_id[row[2]] for row in rows]
        reported_distances = [row[3] for row in rows]
        distances = np.linalg.norm(vectors - vectors[query_index], axis=1)
        assert len(
            {query_index, *neighbour_indices}
        ) == k + 1 and reported_distances == sorted(reported_distances)
        assert np.abs(distances[neighbour_indices] - reported_distances).max() < 1e-12
        true_positives += (
            distances[neighbour_indices] <= np.partition(distances, k)[k] + 1e-9
        ).sum()
    return true_positives / len(neighbour_rows)


@pytest.mark.parametrize("data", ["large_sample", "awkward_data"])
def test_similar_tracks_match_exact_nearest_neighbours(spark, request, data):
    folder = request.getfixturevalue(data)
    neighbour_rows = rows_of(queries.approx_similar_tracks(spark, folder))
    assert compute_neighbour_recall(neighbour_rows, load_feature_vectors(folder)) == 1


def test_full_radius_search_is_exact_with_many_duplicate_vectors(spark, as_if_large):
    vectors = np.random.default_rng(2).random((900, 3)).round(1)
    vectors[::3] = 0.5
    points = {f"p{index}": vector.tolist() for index, vector in enumerate(vectors)}
    neighbours_df = nearest_neighbours(
        make_df(spark, POINT_SCHEMA, points.items()), 3, 5, cell_points=16
    )
    assert compute_neighbour_recall(rows_of(neighbours_df), points) == 1


def test_nearest_neighbours_returns_all_other_points_when_fewer_than_k(spark):
    points = {"a": [0.0], "b": [0.0], "": [1.0]}
    neighbours_df = nearest_neighbours(
        make_df(spark, POINT_SCHEMA, points.items()), 1, 5, cell_points=1
    )
    assert compute_neighbour_recall(rows_of(neighbours_df), points) == 1
    assert nearest_neighbours(
        make_df(spark, POINT_SCHEMA, [("a", [0.0])]), 1, 5
    ).isEmpty()


@pytest.mark.parametrize("data", ["sample", "large_sample"])
def test_audio_clusters_are_compact_and_independent_of_partitioning(
    spark, request, data
):
    folder = request.getfixturevalue(data)
    points = load_feature_vectors(folder)
    assignments = rows_of(queries.cluster_tracks_by_sound(spark, folder))
    vectors = np.array(list(points.values()))
    labels = np.array([row[1] for row in assignments])
    assert [row[0] for row in assignments] == list(points) and set(labels) == set(
        range(8)
    )

    centres = np.array([vectors[labels == label].mean(axis=0) for label in range(8)])
    nearest_labels = ((vectors[:, None] - centres) ** 2).sum(axis=2).argmin(axis=1)
    assert (nearest_labels == labels).mean() > 0.98
    assert ((vectors - centres[labels]) ** 2).sum() < 0.3 * vectors.var(
        axis=0
    ).sum() * len(vectors)
    with settings(spark, LARGE_DATA_CONF):
        assert rows_of(queries.cluster_tracks_by_sound(spark, folder)) == assignments


def test_kmeans_fits_separate_centre_for_small_outlier_cluster(spark):
    def fit_with_partitions(num_partitions):
        offset = when(col("id") % 10_000 == 7, 100).otherwise(0)
        coords = (
            pmod(xxhash64("id", lit(axis)), 1000) / 1000 + offset for axis in range(2)
        )
        points_df = spark.range(200_000, numPartitions=num_partitions).withColumn(
            "vector", array(*coords)
        )
        return fit_centres(points_df, 5)

    centres = fit_with_partitions(2)
    assert (centres.min(axis=1) > 100).sum() == 1
    assert np.array_equal(centres, fit_with_partitions(5))


def test_kmeans_raises_when_not_converged(spark):
    coords = (pmod(xxhash64("id", lit(axis)), 1000) / 1000 for axis in range(4))
    with pytest.raises(ConvergenceError):
        fit_centres(
            spark.range(5000).withColumn("vector", array(*coords)), 8, most_passes=1
        )


def test_new_tracks_are_assigned_using_persisted_centres(spark, warehouse):
    training_df = make_df(
        spark,
        POINT_SCHEMA,
        [("loud", [1.0] * 7), ("soft", [0.0] * 7), ("too", [0.0] * 7)],
    )
    centres_table = warehouse.table("centres")
    clusters = dict(tracks.cluster_by_sound(training_df, centres_table).collect())
    assert clusters["soft"] == clusters["too"] != clusters["loud"]
    assigned_df = tracks.assign_clusters(
        make_df(spark, POINT_SCHEMA, [("new", [0.8] * 7)]), centres_table.read()
    )
    assert rows_of(assigned_df) == [("new", clusters["loud"])]


def test_feature_vectors_require_all_seven_features_in_range(spark, awkward_data):
    actual = rows_of(audio_feature_vectors(Dataset(spark, awkward_data).lookups()))
    assert dict(actual) == load_feature_vectors(awkward_data)


def test_embeddings_capture_audio_similarity_without_using_audio_features(
    spark, large_sample
):
    embeddings = dict(rows_of(queries.learn_track_embeddings(spark, large_sample)))
    played_tracks = select(
        large_sample, "SELECT DISTINCT track_id FROM listens ORDER BY 1"
    )
    assert list(embeddings) == [track for (track,) in played_tracks]
    np.testing.assert_allclose(np.linalg.norm(list(embeddings.values()), axis=1), 1)

    track_features = {
        track: vector
        for track, vector in load_feature_vectors(large_sample).items()
        if track in embeddings
    }
    vectors = np.array([embeddings[track] for track in track_features])
    features = np.array([*track_features.values()])
    similarity = vectors @ vectors.T
    np.fill_diagonal(similarity, -1)
    neighbour_distances = np.linalg.norm(
        features - features[similarity.argmax(axis=1)], axis=1
    )
    random_distances = np.linalg.norm(
        features - np.random.default_rng(0).permutation(features), axis=1
    )
    assert neighbour_distances.mean() < 0.6 * random_distances.mean()


def test_embeddings_are_closer_for_shared_sessions_than_shared_listeners(
    spark, tmp_path
):
    rng = Random(4)
    pages = [page(0, [None, item(None), item("unheard", "never")])]
    for page_id in range(1, 161):
        mood, start = "abcd"[page_id % 4], NOON + timedelta(hours=page_id)
        session_tracks = [
            "hit",
            *(f"{mood}{track}" for track in rng.sample(range(10), 5)),
        ]
        items = [
            item(track, start + timedelta(minutes=n))
            for n, track in enumerate(session_tracks)
        ]
        pages.append(page(page_id, items * 2, listener=page_id % 3))
    folder = write_dataset(
        tmp_path, history_pages=[*pages, page(-1, [item("")], listener=9)]
    )

    embeddings = dict(rows_of(queries.learn_track_embeddings(spark, folder)))
    assert embeddings.pop("hit") and embeddings.pop("") and len(embeddings) == 40
    vectors = np.array([*embeddings.values()])
    moods = np.array([track[0] for track in embeddings])
    similarity = vectors @ vectors.T
    same_mood = moods[:, None] == moods
    assert similarity[same_mood].min() > similarity[~same_mood].max()


def test_predicted_energy_adjusts_global_mean_by_artist_and_album_effects(spark):
    dimension_ids = {
        **{"b": ("loud", "rock"), "c": ("soft", "folk"), "a": ("loud", "rock")},
        **{"d": ("other", "folk"), "e": (None, None), None: ("loud", "rock")},
    }
    plays_df = make_df(
        spark,
        PLAY.schema,
        [("p", track, *ids) for track, ids in dimension_ids.items()] * 2,
    )
    track_energy = {"b": 0.9, "c": 0.1, "a": 1.0, "d": float("nan")}
    lookups_df = make_df(
        spark,
        LOOKUPS,
        [make_lookup(1, track, energy=track_energy[track]) for track in track_energy],
    )

    predictions_df = energy.predict_energy(plays_df, lookups_df)
    assert rows_of(
        predictions_df.select("track_id", "role", F.round("predicted_energy", 9))
    ) == [
        ("a", "held_out", 0.836),
        ("d", "unknown", 0.18),
        ("e", "unknown", 0.5),
    ]
    assert rows_of(energy.held_out_rmse(predictions_df)) == [
        pytest.approx((1, 0.164, 0.5))
    ]


def test_energy_is_imputed_for_all_played_tracks_outside_training_set(
    spark, awkward_data, either_size
):
    sql = """SELECT track_id, if(energy BETWEEN 0 AND 1, 'held_out', 'unknown') AS role
             FROM (SELECT DISTINCT track_id FROM fct_plays WHERE track_id IS NOT NULL)
             LEFT JOIN current_features USING (track_id)
             WHERE role = 'unknown' OR md5(track_id) < '4' ORDER BY 1"""
    actual = rows_of(queries.impute_track_energy(spark, awkward_data))
    assert [row[:2] for row in actual] == select(awkward_data, sql)
    assert all(0 <= predicted <= 1 for *_, predicted in actual)


def test_energy_model_beats_mean_baseline_without_holdout_leakage(spark, sample):
    [(held_out_count, rmse, baseline_rmse)] = rows_of(
        queries.measure_energy_error(spark, sample)
    )
    assert held_out_count > 100 and rmse < 0.5 * baseline_rmse

    dataset = Dataset(spark, sample)
    plays_df = dataset.stored(PLAY)
    lookups_df = dataset.lookups()
    perturbed_energy = when(md5("id") < "4", 1 - col("energy")).otherwise(col("energy"))
    original_predictions, perturbed_predictions = (
        dict(
            energy.predict_energy(plays_df, df)[
                "track_id", "predicted_energy"
            ].collect()
        )
        for df in (lookups_df, lookups_df.withColumn("energy", perturbed_energy))
    )
    assert perturbed_predictions == pytest.approx(original_predictions)
