import shutil
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from listenhouse import schemas
from listenhouse.definitions import load_statement
from listenhouse.entities import ALBUM, PLAY, STAR, TRACK
from listenhouse.sources.folder_table import FolderTable
from listenhouse.sources.table import TableNotFoundError
from listenhouse.sources.warehouse import FolderWarehouse
from listenhouse.streaming import running, tallies
from listenhouse.streaming.feeds import FileFeed
from listenhouse.streaming.loads import stream_loads
from listenhouse.streaming.running import RunningAggregateTable
from tests.builders import NOON, item, make_lookup, page, write_file
from tests.compare import assert_tables_equal, rows_of, run_duckdb_sql

AGGREGATES = {
    "stream_latest_features": (tallies.LATEST_FEATURES, "audio_features"),
    "stream_listener_cursors": (tallies.LISTENER_CURSORS, "history_pages"),
    "stream_response_health": (tallies.RESPONSE_HEALTH, "history_responses"),
    "stream_hourly_listens": (tallies.HOURLY_LISTENS, "history_pages"),
    "stream_listening_sessions": (tallies.SESSIONS, "history_pages"),
}


def inject_append_failure(monkeypatch, table_name, after_it):
    """Make the table's next append fail: after the write if `after_it`, otherwise before it."""
    original_append = FolderTable.append

    def failing_append(table, *args, **kwargs):
        if not table.path.endswith(f"/{table_name}"):
            return original_append(table, *args, **kwargs)
        monkeypatch.setattr(FolderTable, "append", original_append)
        if after_it:
            original_append(table, *args, **kwargs)
        raise InterruptedError("stopped")

    monkeypatch.setattr(FolderTable, "append", failing_append)


@pytest.mark.parametrize("name", AGGREGATES)
def test_aggregate_matches_reference_sql_across_batches_and_restarts(
    warehouse, awkward_data, tmp_path, monkeypatch, name
):
    aggregate, source = AGGREGATES[name]
    table = RunningAggregateTable(warehouse, aggregate)
    feed = FileFeed(tmp_path / "landing", files_per_batch=1)
    feed.path.mkdir()
    late_file, *other_files = sorted(Path(awkward_data, f"{source}.parquet").iterdir())
    for file, fail_after_write in zip(other_files, (False, True)):
        shutil.copy(file, feed.path)
        inject_append_failure(monkeypatch, aggregate.name, fail_after_write)
        with pytest.raises(StreamingQueryException, match="stopped"):
            table.run(feed)
    shutil.copy(late_file, feed.path)

    expected = run_duckdb_sql(
        awkward_data, load_statement("listenhouse.streaming", name)
    )
    table.start(feed).awaitTermination()
    assert_tables_equal(table.read(), expected)
    table.run(feed)
    assert_tables_equal(table.table.read(), expected)


def test_late_event_merges_two_sessions(warehouse, tmp_path):
    def ingest_page(page_id, *minute_offsets):
        items = [
            item(played_at=NOON + timedelta(minutes=offset))
            for offset in minute_offsets
        ]
        write_file(
            tmp_path / "pages" / str(page_id),
            schemas.page_schema(),
            [page(page_id, items)],
        )
        return rows_of(
            RunningAggregateTable(warehouse, tallies.SESSIONS).run(
                FileFeed(tmp_path / "pages")
            )
        )

    end = NOON + timedelta(hours=1)
    assert ingest_page(1, 0, 60) == [(1, NOON, NOON, 1), (1, end, end, 1)]
    assert ingest_page(2, 0, 30) == [(1, NOON, end, 3)]


def test_micro_batches_are_compacted_periodically(warehouse, tmp_path, monkeypatch):
    monkeypatch.setattr(running, "MERGE_EVERY", 2)
    for lookup_id in range(5):
        write_file(
            tmp_path / "lookups" / str(lookup_id),
            schemas.LOOKUPS,
            [make_lookup(lookup_id, "t")],
        )
    features = RunningAggregateTable(warehouse, tallies.LATEST_FEATURES)
    features.start(FileFeed(tmp_path / "lookups", files_per_batch=1)).awaitTermination()
    assert len(features.table.current().folders) == 2
    assert rows_of(features.read().select("lookup_id")) == [(4,)]


def test_compacting_small_batches_does_not_rewrite_base_files(warehouse, tmp_path):
    features = RunningAggregateTable(warehouse, tallies.LATEST_FEATURES)
    folders_by_run = []
    for run_id, batch_size in enumerate([20_000, 1, 1]):
        lookups = [make_lookup(run_id, f"track {i}") for i in range(batch_size)]
        write_file(tmp_path / "lookups" / str(run_id), schemas.LOOKUPS, lookups)
        latest_df = features.run(FileFeed(tmp_path / "lookups"))
        folders_by_run.append(features.table.folders())
    assert [folders[0] for folders in folders_by_run] == folders_by_run[0] * 3 and len(
        folders_by_run[2]
    ) == 2
    assert rows_of(latest_df.groupBy("lookup_id").count()) == [(0, 19_999), (2, 1)]


def test_stream_loads_resume_after_failure_between_tables(
    warehouse, tmp_path, monkeypatch
):
    lookups_path = write_file(
        tmp_path / "lookups", schemas.LOOKUPS, [make_lookup(1, "a", energy=0.5)]
    )
    feed = FileFeed(tmp_path / "pages", files_per_batch=1)
    for page_id, track_ids in enumerate(["ab", "bc"]):
        items = [*map(item, track_ids), item("a", "never", "bad", release_date="0000")]
        write_file(
            feed.path / str(page_id), schemas.page_schema(), [page(page_id, items)]
        )

    inject_append_failure(monkeypatch, TRACK.table, after_it=False)
    with pytest.raises(StreamingQueryException, match="stopped"):
        stream_loads(feed, lookups_path, warehouse)
    assert [warehouse.table(entity.table).read().count() for entity in STAR] == [
        1,
        1,
        0,
        3,
    ]

    stream_loads(feed, lookups_path, warehouse)
    assert [warehouse.table(entity.table).read().count() for entity in STAR] == [
        1,
        1,
        3,
        3,
    ]
    assert [
        warehouse.quarantine(entity.table).read().count() for entity in (ALBUM, PLAY)
    ] == [1, 1]
    tracks_df = warehouse.table(TRACK.table).read().select("track_id", "energy")
    assert rows_of(tracks_df) == [("a", 0.5), ("b", None), ("c", None)]


def test_all_long_running_streams_stop_when_one_fails(
    spark, warehouse, tmp_path, monkeypatch
):
    write_file(tmp_path / "pages" / "1", schemas.page_schema(), [page(1, [item()])])
    feed = FileFeed(tmp_path / "pages", interval="1 second")
    inject_append_failure(monkeypatch, PLAY.table, after_it=False)
    with pytest.raises(StreamingQueryException, match="stopped"):
        stream_loads(feed, "unused", warehouse, [PLAY, ALBUM])
    assert spark.streams.active == []


def test_stream_loads_require_target_table(spark, tmp_path):
    with pytest.raises(TableNotFoundError):
        stream_loads(
            FileFeed(tmp_path), "unused", FolderWarehouse(spark, tmp_path), [PLAY]
        )
