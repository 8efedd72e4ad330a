"""Tests for listener erasure, dimension restoration and end-to-end runs on catalog tables."""

import json
from datetime import date
from hashlib import md5

import pytest

from listenhouse import scratch
from listenhouse.entities import ALBUM, DIMENSIONS, PLAY, STAR, TRACK
from listenhouse.plans import erasure, queries, restore, runs
from listenhouse.sources.dataset import Dataset
from listenhouse.sources.folder_table import FolderTable
from listenhouse.sources.warehouse import CatalogWarehouse
from tests.builders import DAY, NOON, TIME_TEXT, item, make_lookup, page, write_dataset
from tests.compare import rows_of

ERASURE_TABLES = erasure.PAGES, erasure.RESPONSES, erasure.STAGED_PLAYS, PLAY.table


def play_ids(*track_ids):
    return sorted(
        md5(f"{track_id}-{TIME_TEXT}".encode()).hexdigest() for track_id in track_ids
    )


@pytest.mark.parametrize("stops_at", [PLAY.table, erasure.RESPONSES])
def test_interrupted_erasure_completes_on_retry(spark, tmp_path, monkeypatch, stops_at):
    def make_response(response_id, listener_id, *track_ids):
        return (
            response_id,
            listener_id,
            NOON,
            json.dumps({"items": list(map(item, track_ids))}),
        )

    all_play_ids = play_ids("paged", "responded", "shared", "other", "untraced") * 2
    folder = write_dataset(
        tmp_path,
        history_pages=[
            page(1, [item("paged"), item("shared")]),
            page(2, [item("other")], 2),
        ],
        history_responses=[
            make_response(1, 1, "responded"),
            make_response(2, 2, "shared"),
            (3, 1, NOON, "{"),
        ],
        staged_plays=[
            {"play_id": play_id, "load_date": DAY} for play_id in all_play_ids
        ],
        fct_plays=[(play_id,) for play_id in all_play_ids],
    )
    warehouse = Dataset(spark, folder).sandbox()
    original_rewrite = FolderTable.rewrite
    Dataset(spark, folder).copy_exports(warehouse, *ERASURE_TABLES)
    quarantine = warehouse.quarantine(PLAY.table)
    quarantine.overwrite(warehouse.table(erasure.STAGED_PLAYS).read())

    def failing_rewrite(table, transform):
        if table.path.endswith(stops_at):
            raise InterruptedError
        return original_rewrite(table, transform)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(FolderTable, "rewrite", failing_rewrite)
        erasure.erase([1], warehouse)
    assert not erasure.erase([1], warehouse).isEmpty()
    assert erasure.erase([1], warehouse).isEmpty()

    remaining_ids = [
        [row[0] for row in rows_of(warehouse.table(name).read())]
        for name in ERASURE_TABLES
    ]
    assert remaining_ids == [
        [2],
        [2],
        *[play_ids(*["shared", "other", "untraced"] * 2)] * 2,
    ]
    assert quarantine.read().count() == 6


def test_missing_dimension_rows_are_restored_once_with_dates_and_features(
    spark, tmp_path
):
    folder = write_dataset(
        tmp_path,
        fct_plays=[("p", "t", "al", "guest"), ("q", "unknown", "undated", None)] * 2,
        history_pages=[
            page(1, [item(artists=["ar", "guest"], release_date="1999-7"), item("u")])
        ],
        staged_albums=[
            ("al", "A", "0000", None, date.min),
            ("undated", "U", "soon", None, DAY),
        ],
        audio_features=[make_lookup(1, "t", tempo=90.0)],
    )
    dataset = Dataset(spark, folder)
    warehouse = dataset.sandbox(*STAR)
    inputs = (
        dataset.staged_files(DIMENSIONS),
        dataset.pages_path,
        dataset.lookups(),
        warehouse,
    )

    unresolved_row = ("dim_tracks", "unknown", "unresolved", None, None)
    assert rows_of(restore.restore_dimensions(*inputs)) == [
        ("dim_albums", "al", "restored", "al", date(1999, 7, 1)),
        ("dim_albums", "undated", "undated", "U", None),
        ("dim_artists", "guest", "restored", "guest", None),
        ("dim_tracks", "t", "restored", "t", None),
        unresolved_row,
    ]
    assert rows_of(restore.restore_dimensions(*inputs)) == [unresolved_row]
    assert rows_of(warehouse.table(TRACK.table).read().select("track_id", "tempo")) == [
        ("t", 90.0)
    ]
    assert [
        warehouse.table(entity.table).read().count() for entity in (ALBUM, PLAY)
    ] == [2, 4]


def test_catalog_load_and_backfill_is_idempotent(spark, awkward_data):
    def get_database_names():
        return {database.name for database in spark.catalog.listDatabases()}

    def snapshot_tables():
        table_names = [
            *(f"{core_db}.{entity.table}" for entity in STAR),
            f"{dev_db}.{TRACK.table}",
        ]
        return [sorted(map(repr, rows_of(spark.table(name)))) for name in table_names]

    dataset = Dataset(spark, awkward_data)
    existing_dbs = get_database_names()
    with scratch.cleared_afterwards(spark):
        queries.run_catalog_warehouse(spark, awkward_data)
        core_db, dev_db = sorted(get_database_names() - existing_dbs)
        first_snapshot = snapshot_tables()
        paths = {entity: dataset.staged_path(entity) for entity in STAR}
        warehouses = (CatalogWarehouse(spark, name) for name in (core_db, dev_db))
        runs.load_and_backfill(paths, dataset.lookups(), *warehouses)
        assert snapshot_tables() == first_snapshot
        assert not spark.table(f"{core_db}.rejected_fct_plays").isEmpty()
    assert get_database_names() == existing_dbs
