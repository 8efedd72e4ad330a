"""Flatten nested history pages into rows.

The `*_FIELDS` tuples list the item fields each function requires. Pass them to the page reader.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, get, inline, posexplode

from listenhouse.functions.keys import play_id
from listenhouse.functions.nulls import all_not_null
from listenhouse.functions.times import play_time

ALBUM_FIELDS = (
    "track.album.id",
    "track.album.name",
    "track.album.release_date",
    "track.album.album_type",
)
ARTIST_FIELDS = ("track.album.artists",)
TRACK_FIELDS = ("track.id", "track.name", "track.popularity", "track.type")
PLAY_FIELDS = ("played_at", "track.id", "track.album.id", "track.album.artists.id")
LISTEN_FIELDS = ("played_at", "track.id")
ARTIST_LISTEN_FIELDS = ("played_at", "track.album.artists.id")
CREDIT_FIELDS = ("track.album.id", "track.album.artists.id")


def items(pages: DataFrame) -> DataFrame:
    """Explode pages into one row per played item, with the page columns and item `position`.

    Items with a null track are dropped after positions are assigned.
    """
    page_columns = [name for name in pages.columns if name != "items"]
    return (
        pages.select(*page_columns, posexplode("items").alias("position", "item"))
        .select(*page_columns, "position", "item.*")
        .filter(col("track").isNotNull())
    )


def first_artist() -> Column:
    """Return an item's primary artist: the first one credited on its album, or null."""
    return get("track.album.artists", 0)


def load_date() -> Column:
    """Derive a page's staging `load_date` from `fetched_at`."""
    return col("fetched_at").cast("date").alias("load_date")


def albums(pages: DataFrame) -> DataFrame:
    """Extract the album of every item that has one, leaving `release_date` as a string."""
    album = col("track.album")
    return (
        items(pages)
        .filter(album.isNotNull())
        .select(
            album["id"].alias("album_id"),
            album["name"].alias("name"),
            album["release_date"].alias("release_date"),
            album["album_type"].alias("album_type"),
            load_date(),
        )
    )


def artists(pages: DataFrame) -> DataFrame:
    """Extract the primary artist of every item that has one."""
    artist = first_artist()
    return (
        items(pages)
        .filter(artist.isNotNull())
        .select(
            artist["id"].alias("artist_id"),
            artist["name"].alias("name"),
            artist["type"].alias("artist_type"),
            load_date(),
        )
    )


def credited_artists(pages: DataFrame) -> DataFrame:
    """Like `artists`, but extract every artist credited on each item's album."""
    album_artists = items(pages).select(inline("track.album.artists"), load_date())
    return album_artists.withColumnsRenamed({"id": "artist_id", "type": "artist_type"})


def tracks(pages: DataFrame) -> DataFrame:
    """Extract the track of every item, without audio features."""
    return items(pages).select(
        col("track.id").alias("track_id"),
        "track.name",
        "track.popularity",
        col("track.type").alias("track_type"),
        load_date(),
    )


def plays(pages: DataFrame) -> DataFrame:
    """Extract one play per item, with `play_id`, foreign keys and `played_at` as a string."""
    return items(pages).select(
        play_id(col("track.id"), col("played_at")).alias("play_id"),
        col("track.id").alias("track_id"),
        col("track.album.id").alias("album_id"),
        first_artist()["id"].alias("artist_id"),
        "played_at",
        load_date(),
    )


def listener_plays(pages: DataFrame) -> DataFrame:
    """Extract one play per item, with a listener-scoped `play_id` and `played_at` as a string."""
    return items(pages).select(
        play_id(col("listener_id"), col("track.id"), col("played_at")).alias("play_id"),
        "listener_id",
        col("track.id").alias("track_id"),
        col("played_at").alias("raw_time"),
        "played_at",
        col("fetched_at").alias("first_fetched_at"),
        load_date(),
    )


def track_listen_events(pages: DataFrame) -> DataFrame:
    """Extract `listener_id`, `played_at` and `track_id` from items with a valid time and an id."""
    return _extract_listens(pages, col("track.id"), "track_id")


def listens(pages: DataFrame) -> DataFrame:
    """Return track listen events, deduplicated because a listener's pages overlap.

    Timestamps are compared after parsing, so their original format does not matter.
    """
    return track_listen_events(pages).distinct()


def artist_listens(pages: DataFrame) -> DataFrame:
    """Return deduplicated artist listen events: `listener_id`, `played_at`, `artist_id`."""
    return _extract_listens(pages, first_artist()["id"], "artist_id").distinct()


def credits(pages: DataFrame) -> DataFrame:
    """Extract each item's album credits: `album_id`, `artist_id`, `position`, `fetched_at`."""
    return (
        items(pages)
        .select(
            col("track.album.id").alias("album_id"),
            posexplode("track.album.artists.id").alias("position", "artist_id"),
            "fetched_at",
        )
        .filter(all_not_null("album_id", "artist_id"))
    )


def _extract_listens(pages: DataFrame, id_expr: Column, id_col: str) -> DataFrame:
    played_at = play_time(col("played_at")).alias("played_at")
    events = items(pages).select("listener_id", played_at, id_expr.alias(id_col))
    return events.filter(all_not_null("played_at", id_col))
