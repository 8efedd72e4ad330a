"""Builders for small test inputs. Rows are dicts, and omitted fields default to null."""

from collections.abc import Iterable, Sequence
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from listenhouse import schemas
from listenhouse.entities import STAR, Entity

DAY = date(2024, 3, 4)
NOON = datetime(2024, 3, 4, 12)
TIME_TEXT = "2024-03-04T10:00:00.120Z"

TABLE_SCHEMAS = {
    "history_pages": schemas.page_schema(),
    "history_responses": schemas.RESPONSES,
    "audio_features": schemas.LOOKUPS,
    **{f"staged_{entity.name}s": entity.staged_schema for entity in STAR},
    **{entity.table: entity.schema for entity in STAR},
}


def time_text(timestamp: datetime) -> str:
    return timestamp.isoformat(timespec="milliseconds") + "Z"


def item(
    track: str | None = "t",
    played_at: str | datetime | None = TIME_TEXT,
    album: str | None = "al",
    artists: Sequence[str | None] = ("ar",),
    release_date: str | None = "2020",
) -> dict:
    album_artists = [
        {"id": artist, "name": artist, "type": "artist"} for artist in artists
    ]
    return {
        "played_at": (
            time_text(played_at) if isinstance(played_at, datetime) else played_at
        ),
        "track": {
            "id": track,
            "name": track,
            "album": {
                "id": album,
                "name": album,
                "release_date": release_date,
                "artists": album_artists,
            },
        },
    }


def page(
    page_id: int, items: list | None, listener: int = 1, fetched_at: datetime = NOON
) -> dict:
    return {
        "page_id": page_id,
        "listener_id": listener,
        "fetched_at": fetched_at,
        "items": items,
    }


def make_lookup(
    lookup_id: int, track: str | None, fetched_at: datetime = NOON, **features
) -> dict:
    return {"lookup_id": lookup_id, "fetched_at": fetched_at, "id": track, **features}


def make_df(
    spark: SparkSession, schema: StructType | str, rows: Iterable[dict | tuple]
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(_to_arrow_table(schema, rows), schema)


def staged(
    spark: SparkSession, entity: Entity, rows: Iterable[dict | tuple]
) -> DataFrame:
    """Build a DataFrame of staged rows, with `load_date` defaulting to `DAY`."""
    schema = entity.staged_schema
    return make_df(
        spark, schema, ({"load_date": DAY} | _row_to_dict(schema, row) for row in rows)
    )


def write_file(path: Path, schema: StructType, rows: Iterable[dict | tuple]) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(schema, rows), path)
    return str(path)


def write_dataset(folder: Path, files: int = 1, **tables: list) -> str:
    """Write a dataset folder with `files` Parquet files per table. Omitted tables are empty."""
    for name, schema in TABLE_SCHEMAS.items():
        for part in range(files):
            rows = tables.get(name, [])[part::files]
            write_file(folder / f"{name}.parquet" / f"{part}.parquet", schema, rows)
    return str(folder)


def _row_to_dict(schema: StructType, row: dict | tuple) -> dict:
    return row if isinstance(row, dict) else dict(zip(schema.names, row))


def _to_arrow_table(schema: StructType, rows: Iterable[dict | tuple]) -> pa.Table:
    return pa.Table.from_pylist(
        [_row_to_dict(schema, row) for row in rows], to_arrow_schema(schema)
    )
