from datetime import date, datetime, timedelta

import pytest
from pyspark.sql.functions import col, lit, raise_error, when

from listenhouse.entities import ALBUM, ARTIST, DIMENSIONS, PLAY, STAR, TRACK
from listenhouse.plans import runs, setup
from listenhouse.plans.load import load
from listenhouse.sources.dataset import Dataset
from listenhouse.sources.folder_table import FolderTable
from listenhouse.sources.staging import StagingArea
from tests.builders import DAY, item, make_lookup, page, staged, write_dataset
from tests.compare import rows_of

DAYS = [DAY + timedelta(offset) for offset in range(3)]


def appended(report):
    return {entity.name: result.count for entity, result in report.appended.items()}


@pytest.fixture
def staging(spark, tmp_path):
    staging_area = StagingArea(spark, tmp_path / "staging")
    albums = [
        ("early", "Z", "2020", None, DAYS[0]),
        ("early", "A", "2020", None, DAYS[1]),
        ("mended", "A", "20", None, DAYS[0]),
        ("mended", "B", "2020", None, DAYS[1]),
    ]
    artists = [("last", None, None, DAYS[2])]
    staging_area.stage(
        {ALBUM: staged(spark, ALBUM, albums), ARTIST: staged(spark, ARTIST, artists)}
    )
    return staging_area


def test_overlapping_runs_staging_same_day_each_load_their_own_batch(
    spark, warehouse, tmp_path, monkeypatch
):
    def run_pipeline(track_id):
        dataset = Dataset(
            spark,
            write_dataset(
                tmp_path / track_id, history_pages=[page(1, [item(track_id)])]
            ),
        )
        runs.extract_and_load(
            dataset.pages_path, dataset.lookups_path, tmp_path / "staging", warehouse
        )

    def extract_with_overlapping_run(*args):
        monkeypatch.undo()
        staged_batch = runs.extract(*args)
        run_pipeline("second")
        return staged_batch

    monkeypatch.setattr(runs, "extract", extract_with_overlapping_run)
    run_pipeline("first")
    assert rows_of(warehouse.table(PLAY.table).read().select("track_id")) == [
        ("first",),
        ("second",),
    ]


def test_extract_and_load_writes_parsed_and_enriched_records_once(
    spark, warehouse, tmp_path
):
    items = [
        item("t", release_date="1999-7"),
        item("u", "soon", "bad", release_date="1999-13"),
    ]
    raw_tables = {
        "history_pages": [page(1, items)],
        "audio_features": [make_lookup(1, "t", tempo=90.0)],
    }
    dataset = Dataset(spark, write_dataset(tmp_path / "landed", **raw_tables))
    paths = dataset.pages_path, dataset.lookups_path, tmp_path / "staging"

    first_report, second_report = (
        runs.extract_and_load(*paths, warehouse) for _ in range(2)
    )
    assert appended(first_report) == {"album": 1, "artist": 1, "track": 2, "play": 1}
    assert second_report.records().isEmpty()
    assert setup.create_tables(warehouse) == []

    def collect_column(entity, name):
        return [
            value
            for (value,) in rows_of(warehouse.table(entity.table).read().select(name))
        ]

    assert collect_column(ALBUM, "release_date") == [date(1999, 7, 1)]
    assert collect_column(TRACK, "tempo") == [None, 90.0]
    assert collect_column(PLAY, "played_at") == [datetime(2024, 3, 4, 10, 0, 0, 120000)]
    assert [warehouse.quarantine(e.table).read().count() for e in (ALBUM, PLAY)] == [
        1,
        1,
    ]


def test_daily_load_defaults_to_latest_day(staging, warehouse):
    latest_day_report = runs.load_day(staging.snapshot(), warehouse)
    assert rows_of(latest_day_report.records()) == [("dim_artists", "last", DAYS[2])]
    first_day_report = runs.load_day(staging.snapshot(), warehouse, DAYS[0])
    assert rows_of(first_day_report.records()) == [("dim_albums", "early", DAYS[0])]


def test_catch_up_loads_earliest_valid_record_per_key(staging, warehouse):
    runs.catch_up(staging.snapshot(), warehouse)
    albums_table = warehouse.table(ALBUM.table)
    assert rows_of(albums_table.read().select("album_id", "name")) == [
        ("early", "Z"),
        ("mended", "B"),
    ]
    assert sorted(runs.loaded_days(albums_table)) == DAYS[:2]


def test_catch_up_reads_only_new_and_restaged_days(
    spark, staging, warehouse, monkeypatch
):
    runs.catch_up(staging.snapshot(), warehouse)
    staging.stage({ALBUM: staged(spark, ALBUM, [("late", "L", None, None, DAYS[0])])})
    snapshot, days_read = staging.snapshot(), {}
    original_read = snapshot.read
    monkeypatch.setattr(
        snapshot,
        "read",
        lambda e, days: original_read(e, days_read.setdefault(e, list(days))),
    )

    assert rows_of(runs.catch_up(snapshot, warehouse).records()) == [
        ("dim_albums", "late", DAY)
    ]
    assert days_read == {ALBUM: [DAY], ARTIST: [], TRACK: [], PLAY: []}


def test_failure_before_recording_loaded_days_causes_no_loss_or_duplicates(
    staging, warehouse, monkeypatch
):
    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(runs.RunFailedError):
        patch.setattr(FolderTable, "set_properties", raise_interrupted)
        runs.catch_up(staging.snapshot(), warehouse)
    assert runs.catch_up(staging.snapshot(), warehouse).records().isEmpty()
    assert warehouse.table(ALBUM.table).read().count() == 2
    assert len(runs.loaded_days(warehouse.table(ALBUM.table))) == 2


def test_failed_load_is_reported_and_completes_on_retry(spark, warehouse):
    staged_dfs = {entity: staged(spark, entity, [("a",), ("b",)]) for entity in STAR}
    failing_col = when(col("play_id") == "b", raise_error(lit("lost"))).cast("string")
    failing_dfs = staged_dfs | {
        PLAY: staged_dfs[PLAY].withColumn("track_id", failing_col)
    }

    with pytest.raises(
        runs.RunFailedError, match="dim_albums: appended 2 rows"
    ) as exc_info:
        runs.run_loads(
            spark, lambda entity: load(entity, failing_dfs[entity], warehouse)
        )
    assert tuple(exc_info.value.report.appended) == DIMENSIONS
    assert "lost" in str(exc_info.value.report.errors[PLAY])
    assert warehouse.table(PLAY.table).read().isEmpty()

    retry_report = runs.run_loads(
        spark, lambda entity: load(entity, staged_dfs[entity], warehouse)
    )
    assert appended(retry_report) == {"album": 0, "artist": 0, "track": 0, "play": 2}
