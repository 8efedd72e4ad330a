"""Schema definitions for the landing, staging and warehouse layers."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INTEGER = LongType()
REAL = DoubleType()
DATE = DateType()
TIME = TimestampNTZType()


class SchemaMismatchError(ValueError):
    """Raised when a DataFrame or table does not have the expected columns."""


def struct(**fields: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


# Audio features stored with each track. The first seven range from 0 to 1.
UNIT_FEATURES = (
    "danceability",
    "energy",
    "speechiness",
    "acousticness",
    "instrumentalness",
    "liveness",
    "valence",
)
FEATURE_TYPES = {
    **dict.fromkeys(UNIT_FEATURES, REAL),
    "tempo": REAL,
    "key": INTEGER,
    "duration_ms": INTEGER,
}
FEATURES = tuple(FEATURE_TYPES)

# Raw source schemas.
_ARTIST = struct(id=TEXT, name=TEXT, type=TEXT)
_ALBUM = struct(
    id=TEXT, name=TEXT, release_date=TEXT, album_type=TEXT, artists=ArrayType(_ARTIST)
)
_TRACK = struct(id=TEXT, name=TEXT, popularity=INTEGER, type=TEXT, album=_ALBUM)
ITEMS = ArrayType(struct(played_at=TEXT, track=_TRACK))
RESPONSES = struct(response_id=INTEGER, listener_id=INTEGER, fetched_at=TIME, body=TEXT)
LOOKUPS = struct(
    lookup_id=INTEGER, fetched_at=TIME, id=TEXT, **FEATURE_TYPES, loudness=REAL
)

# The star schema.
ALBUMS = struct(album_id=TEXT, name=TEXT, release_date=DATE, album_type=TEXT)
ARTISTS = struct(artist_id=TEXT, name=TEXT, artist_type=TEXT)
TRACKS = struct(
    track_id=TEXT, name=TEXT, popularity=INTEGER, track_type=TEXT, **FEATURE_TYPES
)
PLAYS = struct(
    play_id=TEXT, track_id=TEXT, album_id=TEXT, artist_id=TEXT, played_at=TIME
)

# The fact table for feeds with more than one listener.
LISTENER_PLAYS = struct(
    play_id=TEXT,
    listener_id=INTEGER,
    track_id=TEXT,
    raw_time=TEXT,
    played_at=TIME,
    first_fetched_at=TIME,
)

# Parquet options for staging and warehouse writes: dictionary encoding only slows these columns.
PLAIN_ENCODING = {
    f"parquet.enable.dictionary#{name}": False for name in ("play_id", "played_at")
}


def item_schema(fields: Iterable[str] = ()) -> ArrayType:
    """Return the type of a page's items, pruned to the dotted paths in `fields` if given.

    Spark does not prune nested columns through an explode that uses more than one of them, so
    jobs list the fields they need and the scan skips the rest, especially the long name strings.
    """
    return _prune_type(ITEMS, [field.split(".") for field in fields])


def page_schema(fields: Iterable[str] = ()) -> StructType:
    """Return the history page schema, with items pruned to `fields` if given."""
    return struct(
        page_id=INTEGER, listener_id=INTEGER, fetched_at=TIME, items=item_schema(fields)
    )


def _prune_type(data_type: DataType, paths: list[list[str]]) -> DataType:
    if not paths or [] in paths:
        return data_type
    if isinstance(data_type, ArrayType):
        return ArrayType(_prune_type(data_type.elementType, paths))
    requested = {path[0] for path in paths}
    if unknown := requested - set(data_type.names):
        raise SchemaMismatchError(
            f"history items have no field {', '.join(sorted(unknown))}"
        )
    return struct(
        **{
            field.name: _prune_type(
                field.dataType, [p[1:] for p in paths if p[0] == field.name]
            )
            for field in data_type
            if field.name in requested
        }
    )


def require_columns(
    actual: Iterable[str], expected: Iterable[str], context: str
) -> None:
    """Raise `SchemaMismatchError` listing missing and extra columns, if there are any."""
    actual, expected = set(actual), set(expected)
    errors = [
        f"{error_type} column {name!r}"
        for error_type, names in (
            ("missing", expected - actual),
            ("extra", actual - expected),
        )
        for name in sorted(names)
    ]
    if errors:
        raise SchemaMismatchError(f"{context}: {', '.join(errors)}")


def conform_to_schema(df: DataFrame, schema: StructType, context: str) -> DataFrame:
    """Reorder and cast the columns of `df` to match `schema`, resolving them by name.

    A missing or extra column is an error. Numeric types are cast, since an integer column with
    nulls is often written as floating point; strings are never cast to another type.
    """
    require_columns(df.columns, schema.names, context)
    return df.to(schema)


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame with `schema` that the optimizer recognizes as an empty relation."""
    empty_df = spark.range(0).filter(lit(False))
    return empty_df.select(lit(None).cast(schema).alias("row")).select("row.*")
