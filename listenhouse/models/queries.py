"""Entry points that run each model on a dataset folder. All writes go to scratch space."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from listenhouse.entities import PLAY
from listenhouse.models import artists, energy, recommendations, scenes, tracks
from listenhouse.operators import flatten
from listenhouse.operators.features import audio_feature_vectors
from listenhouse.sources.dataset import Dataset

# Recommendations are trained on listens before this date and evaluated on the rest.
HELD_OUT_FROM = date(2024, 3, 25)


def rank_artists_by_flow(spark: SparkSession, folder: str) -> DataFrame:
    """Rank artists by PageRank over artist-to-artist listening transitions."""
    return artists.rank_by_transitions(Dataset(spark, folder).artist_listens())


def artist_collaboration_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group artists who are directly or transitively connected by shared album credits."""
    pages = Dataset(spark, folder).pages(flatten.CREDIT_FIELDS)
    return artists.find_collaboration_groups(flatten.credits(pages))


def find_artist_scenes(spark: SparkSession, folder: str) -> DataFrame:
    """Detect communities of artists who share many listeners."""
    return scenes.find_scenes(Dataset(spark, folder).artist_listens())


def recommend_artists(
    spark: SparkSession, folder: str, day: date = HELD_OUT_FROM
) -> DataFrame:
    """Recommend ten unheard artists to each listener."""
    listens = Dataset(spark, folder).artist_listens()
    return recommendations.recommend(recommendations.listens_before(listens, day))


def measure_recommendations(
    spark: SparkSession, folder: str, day: date = HELD_OUT_FROM
) -> DataFrame:
    """Count hits on held-out listens for the recommender and the popularity baseline."""
    return recommendations.count_hits(Dataset(spark, folder).artist_listens(), day)


def approx_similar_tracks(spark: SparkSession, folder: str) -> DataFrame:
    """Find each track's five nearest neighbours by audio features."""
    return tracks.find_similar_tracks(
        audio_feature_vectors(Dataset(spark, folder).lookups())
    )


def cluster_tracks_by_sound(spark: SparkSession, folder: str) -> DataFrame:
    """Group tracks into eight clusters by audio features."""
    dataset = Dataset(spark, folder)
    centres_table = dataset.sandbox().table("sound_centres")
    return tracks.cluster_by_sound(
        audio_feature_vectors(dataset.lookups()), centres_table
    )


def learn_track_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Learn an embedding for each track from the sessions it is played in."""
    return tracks.learn_session_embeddings(Dataset(spark, folder).listens())


def impute_track_energy(spark: SparkSession, folder: str) -> DataFrame:
    """Predict energy for played tracks whose value is missing or held out."""
    dataset = Dataset(spark, folder)
    predictions = energy.predict_energy(dataset.stored(PLAY), dataset.lookups())
    return predictions.select("track_id", "role", "predicted_energy")


def measure_energy_error(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the RMSE of the energy predictions on the held-out tracks."""
    dataset = Dataset(spark, folder)
    return energy.held_out_rmse(
        energy.predict_energy(dataset.stored(PLAY), dataset.lookups())
    )
