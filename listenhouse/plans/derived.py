"""Derived tables that preserve details the star schema drops or simplify reporting."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from listenhouse import scratch
from listenhouse.entities import ALBUM, ARTIST, PLAY, TRACK
from listenhouse.functions.nulls import all_not_null
from listenhouse.operators import flatten
from listenhouse.operators.dedupe import distinct_rows, aggregate_per_id
from listenhouse.operators.joins import lookup_join
from listenhouse.operators.sequences import build_validity_intervals
from listenhouse.sizes import is_small
from listenhouse.sources.landing import read_pages
from listenhouse.sources.warehouse import Warehouse

POPULARITY_FIELDS = ("track.id", "track.popularity")


def write_album_credits(pages_path: str, warehouse: Warehouse) -> DataFrame:
    """Rebuild the `album_credits` table from all pages and return the written rows."""
    pages = read_pages(warehouse.spark, pages_path, flatten.CREDIT_FIELDS)
    return warehouse.table("album_credits").overwrite(album_credits(pages))


def write_popularity_history(pages_path: str, warehouse: Warehouse) -> DataFrame:
    """Rebuild the `popularity_history` table from all pages and return the written rows."""
    pages = read_pages(warehouse.spark, pages_path, POPULARITY_FIELDS)
    return warehouse.table("popularity_history").overwrite(popularity_history(pages))


def write_play_mart(warehouse: Warehouse) -> DataFrame:
    """Rebuild the `play_mart` table from the star schema and return the written rows."""
    star_dfs = (
        warehouse.table(entity.table).read() for entity in (PLAY, TRACK, ALBUM, ARTIST)
    )
    return warehouse.table("play_mart").overwrite(play_mart(*star_dfs))


def album_credits(pages: DataFrame) -> DataFrame:
    """Return each album-artist pair with its best credit position and first and last seen times."""
    return (
        flatten.credits(pages)
        .groupBy("album_id", "artist_id")
        .agg(
            F.min("position").alias("best_position"),
            F.min("fetched_at").alias("first_seen_at"),
            F.max("fetched_at").alias("last_seen_at"),
        )
    )


def popularity_history(pages: DataFrame) -> DataFrame:
    """Build contiguous popularity intervals per track, using the maximum at each fetch time."""
    observations = (
        flatten.items(pages)
        .select(col("track.id").alias("track_id"), "fetched_at", "track.popularity")
        .filter(all_not_null("track_id", "popularity"))
        .groupBy("track_id", "fetched_at")
        .agg(F.max("popularity").alias("popularity"))
    )
    return build_validity_intervals(
        observations, "track_id", "fetched_at", "popularity"
    )


def play_mart(
    plays: DataFrame, tracks: DataFrame, albums: DataFrame, artists: DataFrame
) -> DataFrame:
    """Enrich distinct plays with names, track duration and release date from the dimensions.

    Duplicate dimension ids are resolved by taking the minimum of each column.
    """
    dimensions = {
        "track_id": aggregate_per_id(
            tracks,
            "track_id",
            track_name=F.min("name"),
            duration_ms=F.min("duration_ms"),
        ),
        "album_id": aggregate_per_id(
            albums,
            "album_id",
            album_name=F.min("name"),
            release_date=F.min("release_date"),
        ),
        "artist_id": aggregate_per_id(artists, "artist_id", artist_name=F.min("name")),
    }
    attribute_cols = [
        name for dimension in dimensions.values() for name in dimension.columns[1:]
    ]

    def join_dimensions(df: DataFrame, hot_key_source: DataFrame) -> DataFrame:
        for key, dimension in dimensions.items():
            df = lookup_join(df, dimension, [key], hot_in=hot_key_source)
        return df

    unique_plays = distinct_rows(plays, PLAY.key)
    if sum(not is_small(dimension) for dimension in dimensions.values()) < 2:
        return join_dimensions(unique_plays, plays).select(
            *plays.columns, *attribute_cols
        )

    # Each large dimension would add a shuffle of the plays. Instead, join the dimensions to the
    # distinct id combinations (roughly one per track), then join the result to the plays once.
    ids = struct(*dimensions).alias("ids")
    id_combinations = scratch.materialize(
        plays.select(*dimensions).distinct(), "combinations"
    )
    lookup = join_dimensions(id_combinations, id_combinations).select(
        ids, *attribute_cols
    )
    enriched = lookup_join(
        unique_plays.select("*", ids), lookup, ["ids"], hot_in=plays.select(ids)
    )
    return enriched.select(*plays.columns, *attribute_cols)
