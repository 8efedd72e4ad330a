"""Warehouse entity definitions: the target table, key and parsers for each record type."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, when
from pyspark.sql.types import StructType

from listenhouse import schemas
from listenhouse.functions.times import play_time, release_date


@dataclass(frozen=True, eq=False)
class Entity:
    """A staged record type and the table it is loaded into.

    `parsers` maps columns staged as raw strings to their parsers. A parser returns null for an
    invalid string, which rejects the row; a value that was already null is accepted. `layout` maps
    the table's derived partition columns to their SQL expressions.
    """

    name: str
    table: str
    schema: StructType
    key: tuple[str, ...]
    parsers: Mapping[str, Callable[[Column], Column]] = field(default_factory=dict)
    layout: Mapping[str, str] = field(default_factory=dict)

    @property
    def id(self) -> str:
        """The name of the id column, which is always first in the schema."""
        return self.schema.names[0]

    @property
    def staged_schema(self) -> StructType:
        """The table schema with parsed columns typed as raw strings, plus `load_date`."""
        types = {column.name: column.dataType for column in self.schema}
        raw_types = dict.fromkeys(self.parsers, schemas.TEXT)
        return schemas.struct(**types | raw_types, load_date=schemas.DATE)

    def bind_staged(self, df: DataFrame) -> DataFrame:
        """Conform `df` to the staged schema (`load_date` optional) or raise `SchemaMismatchError`."""
        if "load_date" not in df.columns:
            df = df.withColumn("load_date", lit(None).cast("date"))
        return schemas.conform_to_schema(df, self.staged_schema, f"staged {self.name}s")

    def labels(self) -> tuple[Column, Column]:
        """Return `table_name` and `record_id`, which identify a record in multi-table reports."""
        return lit(self.table).alias("table_name"), col(self.id).alias("record_id")

    def fault(self) -> Column:
        """Return the rejection reason for a staged row, or null if the row is valid."""
        reasons = [
            when(col(name).isNotNull() & parse(col(name)).isNull(), f"bad_{name}")
            for name, parse in self.parsers.items()
        ]
        return coalesce(*reasons, lit(None).cast("string"))

    def accepted(self, staged: DataFrame) -> DataFrame:
        """Return the valid staged rows with their raw string columns parsed."""
        parsed_cols = {name: parse(col(name)) for name, parse in self.parsers.items()}
        return staged.filter(self.fault().isNull()).withColumns(parsed_cols)

    def rejected(self, staged: DataFrame) -> DataFrame:
        """Return the invalid staged rows, unparsed, with a `reason` column."""
        return staged.withColumn("reason", self.fault()).filter(
            col("reason").isNotNull()
        )


ALBUM = Entity(
    "album", "dim_albums", schemas.ALBUMS, ("album_id",), {"release_date": release_date}
)
ARTIST = Entity("artist", "dim_artists", schemas.ARTISTS, ("artist_id",))
TRACK = Entity("track", "dim_tracks", schemas.TRACKS, ("track_id",))
PLAY = Entity(
    "play",
    "fct_plays",
    schemas.PLAYS,
    ("play_id",),
    {"played_at": play_time},
    layout={"play_date": "cast(played_at as date)"},
)

DIMENSIONS = (ALBUM, ARTIST, TRACK)
STAR = (*DIMENSIONS, PLAY)

LISTENER_PLAY = Entity(
    "listener_play",
    "fct_listener_plays",
    schemas.LISTENER_PLAYS,
    ("listener_id", "track_id", "raw_time"),
    {"played_at": play_time},
    layout=PLAY.layout,
)
