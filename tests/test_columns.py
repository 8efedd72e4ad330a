"""Test that jobs fail before writing when a file's columns do not match the declared schema."""

import pytest
from pyspark.errors import StreamingQueryException

from listenhouse import schemas
from listenhouse.entities import ALBUM, ARTIST, PLAY, STAR, TRACK
from listenhouse.plans import runs
from listenhouse.plans.load import load_path
from listenhouse.queries import QUERIES
from listenhouse.schemas import SchemaMismatchError
from listenhouse.sources.dataset import Dataset
from listenhouse.streaming import tallies
from listenhouse.streaming.feeds import FileFeed
from listenhouse.streaming.loads import stream_loads
from listenhouse.streaming.running import RunningAggregateTable
from tests.builders import (
    DAY,
    TABLE_SCHEMAS,
    item,
    make_lookup,
    page,
    write_dataset,
    write_file,
)


def without(schema, name):
    return schemas.struct(
        **{field.name: field.dataType for field in schema if field.name != name}
    )


@pytest.mark.parametrize(
    ("entity", "column"),
    [
        (ALBUM, "release_date"),
        (ARTIST, "name"),
        (TRACK, "energy"),
        (TRACK, "key"),
        (PLAY, "load_date"),
    ],
)
def test_load_fails_if_any_staged_file_is_missing_a_column(
    warehouse, tmp_path, entity, column
):
    folder = tmp_path / "staged files"
    row = {entity.id: "x", "load_date": DAY}
    for name in ("1", "3"):
        write_file(folder / name, entity.staged_schema, [row])
    write_file(folder / "2-short", without(entity.staged_schema, column), [row])
    with pytest.raises(
        SchemaMismatchError, match=f"2-short: missing column '{column}'"
    ):
        load_path(entity, folder, warehouse)
    table = warehouse.table(entity.table)
    assert table.folders() == table.unused_folders() == []


def test_boundary_values_are_not_mistaken_for_missing_columns(warehouse, tmp_path):
    for name in "ab":
        row = {
            "track_id": name,
            "name": "\U0010ffff",
            "key": 2**63 - 1,
            "tempo": float("nan"),
        }
        write_file(tmp_path / "staged" / f"load_date={DAY}" / name, TRACK.schema, [row])
    assert load_path(TRACK, tmp_path / "staged", warehouse).count == 2


@pytest.mark.parametrize(
    "name", ["load_one_staged_day", "catch_up_staged_days", "check_staged_days"]
)
def test_staging_queries_fail_on_missing_load_date(spark, tmp_path, name):
    folder = write_dataset(tmp_path)
    write_file(
        tmp_path / "staged_plays.parquet" / "0.parquet",
        PLAY.staged_schema[:-1],
        [("p",)],
    )
    with pytest.raises(SchemaMismatchError, match="missing column 'load_date'"):
        QUERIES[name](spark, folder)


@pytest.mark.parametrize("file", ["0.parquet", "another.parquet"])
@pytest.mark.parametrize(
    ("table", "column"),
    [
        ("history_pages", "items"),
        ("history_pages", "fetched_at"),
        ("audio_features", "energy"),
    ],
)
def test_extract_fails_on_missing_source_column(
    spark, warehouse, tmp_path, table, column, file
):
    source_rows = {
        "history_pages": [page(1, [item()])],
        "audio_features": [make_lookup(1, "t")],
    }
    data = Dataset(spark, write_dataset(tmp_path, **source_rows))
    incomplete_schema = without(TABLE_SCHEMAS[table], column)
    write_file(
        tmp_path / f"{table}.parquet" / file, incomplete_schema, source_rows[table]
    )
    with pytest.raises(SchemaMismatchError, match=f"missing column '{column}'"):
        runs.extract_and_load(
            data.pages_path, data.lookups_path, tmp_path / "staging", warehouse
        )
    assert not (tmp_path / "staging").exists()
    assert not any(warehouse.table(entity.table).folders() for entity in STAR)


def test_stream_fails_on_missing_page_column(warehouse, tmp_path):
    write_file(tmp_path / "pages" / "1", schemas.page_schema(), [page(1, [item()])])
    write_file(
        tmp_path / "pages" / "2", without(schemas.page_schema(), "items"), [page(2, [])]
    )
    with pytest.raises(StreamingQueryException, match="missing column 'items'"):
        stream_loads(FileFeed(tmp_path / "pages"), "unused", warehouse, [PLAY])
    assert warehouse.table(PLAY.table).folders() == []


@pytest.mark.parametrize(
    ("tally", "column"),
    [(tallies.LATEST_FEATURES, "energy"), (tallies.RESPONSE_HEALTH, "body")],
)
def test_running_aggregate_fails_to_start_on_missing_column(
    warehouse, tmp_path, tally, column
):
    row = {tally.landed.names[0]: 1}
    write_file(tmp_path / "landed" / "1", tally.landed, [row])
    write_file(tmp_path / "landed" / "2", without(tally.landed, column), [row])
    with pytest.raises(SchemaMismatchError, match=f"missing column '{column}'"):
        RunningAggregateTable(warehouse, tally).run(FileFeed(tmp_path / "landed"))
