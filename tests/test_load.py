from datetime import date, datetime
from hashlib import md5
from pathlib import Path
from threading import Barrier

import pandas as pd
import pytest

from listenhouse import schemas
from listenhouse.entities import ALBUM, ARTIST, LISTENER_PLAY, PLAY, TRACK
from listenhouse.plans import load as loading
from listenhouse.plans import maintain, setup
from listenhouse.plans.load import (
    LoadPolicy,
    RejectedRowsError,
    load,
    load_listener_plays,
    load_path,
)
from listenhouse.session import parallel_map
from listenhouse.sources.table import TableNotFoundError
from listenhouse.sources.warehouse import FolderWarehouse
from tests.builders import DAY, NOON, TIME_TEXT, make_df, item, page, staged
from tests.compare import rows_of


def play(play_id, played_at=TIME_TEXT):
    return {"play_id": play_id, "played_at": played_at}


def stored(warehouse, entity, *columns):
    return rows_of(warehouse.table(entity.table).read().select(*columns or "*"))


def test_appends_only_new_ids_using_null_safe_matching(spark, warehouse, either_size):
    load(ARTIST, staged(spark, ARTIST, [(None, "old"), ("a", "old")]), warehouse)
    batch = [
        (None, "new"),
        ("a", "new"),
        ("A", "new"),
        ("b", "n", "x"),
        ("b", "m", "y"),
    ] * 2

    assert load(ARTIST, staged(spark, ARTIST, batch), warehouse).count == 2
    assert load(ARTIST, staged(spark, ARTIST, batch), warehouse).count == 0
    assert stored(warehouse, ARTIST) == [
        (None, "old", None),
        ("A", "new", None),
        ("a", "old", None),
        ("b", "m", "y"),
    ]


def test_rejected_rows_are_quarantined_once_and_valid_rows_load(
    spark, warehouse, either_size
):
    albums = [
        ("a", "A", "0000"),
        ("a", "B", "2020-7"),
        ("b", "B", "2021-02-30"),
        ("c", "C", None),
    ]
    results = [load(ALBUM, staged(spark, ALBUM, albums), warehouse) for _ in range(2)]
    assert [(result.count, result.set_aside) for result in results] == [(2, 2), (0, 0)]
    assert stored(warehouse, ALBUM) == [
        ("a", "B", date(2020, 7, 1), None),
        ("c", "C", None, None),
    ]
    assert rows_of(warehouse.quarantine(ALBUM.table).read()) == [
        ("a", "A", "0000", None, DAY, "bad_release_date"),
        ("b", "B", "2021-02-30", None, DAY, "bad_release_date"),
    ]


def test_quarantined_plays_with_parseable_timestamps_are_recovered_once(
    spark, warehouse
):
    assert loading.recover_plays(warehouse).count == 0
    plays = [
        play("whole", "2024-03-04T12:00:00Z"),
        play("unreal", "2024-02-30T12:00:00Z"),
    ]
    load(PLAY, staged(spark, PLAY, plays), warehouse)

    assert [loading.recover_plays(warehouse).count for _ in range(2)] == [1, 0]
    assert stored(warehouse, PLAY, "play_id", "played_at") == [("whole", NOON)]
    assert warehouse.quarantine(PLAY.table).read().count() == 2


def test_recovery_deduplicates_plays_across_timestamp_formats(
    spark, warehouse, either_size
):
    timestamps = [
        "2024-03-04T12:00:00Z",
        "2024-03-04 12:00:00.000Z",
        "2024-03-04T13:00:00.0+01:00",
    ]
    plays = [
        make_hashed_play(track, time)
        for track in ("lost", "stored")
        for time in timestamps
    ]
    plays.append(make_hashed_play("stored", "2024-03-04T12:00:00.000Z"))
    load(PLAY, staged(spark, PLAY, plays), warehouse)

    assert [loading.recover_plays(warehouse).count for _ in range(2)] == [1, 0]
    assert stored(warehouse, PLAY, "track_id", "played_at") == [
        ("lost", NOON),
        ("stored", NOON),
    ]


def test_strict_load_fails_before_writing(spark, warehouse):
    plays = [play("good"), play("bad", "2024-03-04T10:00:00Z")]
    with pytest.raises(RejectedRowsError, match="2024-03-04T10:00:00Z"):
        load(PLAY, staged(spark, PLAY, plays), warehouse, LoadPolicy(strict=True))
    assert stored(warehouse, PLAY) == []
    assert (
        load(
            PLAY, staged(spark, PLAY, plays[:1]), warehouse, LoadPolicy(strict=True)
        ).count
        == 1
    )


def test_load_does_not_create_missing_table(spark, tmp_path):
    with pytest.raises(TableNotFoundError):
        load(
            PLAY,
            staged(spark, PLAY, [play("p", "bad")]),
            FolderWarehouse(spark, tmp_path),
        )
    assert list(tmp_path.iterdir()) == []


@pytest.mark.parametrize(
    ("columns", "complaint"),
    [
        (["artist_id", "name"], "missing column 'artist_type'"),
        (["artist_id", "name", "artist_type", "genre"], "extra column 'genre'"),
    ],
)
def test_rejects_file_with_missing_or_extra_columns(
    warehouse, tmp_path, columns, complaint
):
    pd.DataFrame([dict.fromkeys(columns, "x")]).to_parquet(tmp_path / "artists.parquet")
    with pytest.raises(schemas.SchemaMismatchError, match=complaint):
        load_path(ARTIST, tmp_path / "artists.parquet", warehouse)


def test_loads_pandas_file_with_different_column_order_and_numeric_types(
    warehouse, tmp_path
):
    null_row = dict.fromkeys(reversed(schemas.TRACKS.names))
    tracks = pd.DataFrame(
        [null_row | {"track_id": "a", "key": 5}, null_row | {"track_id": "b"}]
    )
    assert tracks["key"].dtype == float
    tracks.to_parquet(tmp_path / "tracks.parquet")
    load_path(TRACK, tmp_path / "tracks.parquet", warehouse)
    loaded = stored(warehouse, TRACK, "track_id", "key", "name")
    assert loaded == [("a", 5, None), ("b", None, None)]


def test_legacy_track_table_requires_schema_migration(spark, tmp_path):
    warehouse = FolderWarehouse(spark, tmp_path)
    legacy_df = make_df(spark, schemas.TRACKS[:4], [("old", "Old", 1, "track")])
    warehouse.table(TRACK.table).create(legacy_df.schema, legacy_df)
    tracks_df = staged(
        spark, TRACK, [{"track_id": name, "energy": 0.5} for name in ("old", "new")]
    )

    with pytest.raises(schemas.SchemaMismatchError, match="missing column 'energy'"):
        load(TRACK, tracks_df, warehouse)
    assert setup.add_missing_columns(warehouse, TRACK) == list(schemas.FEATURES)
    assert setup.add_missing_columns(warehouse, TRACK) == []
    load(TRACK, tracks_df, warehouse)
    assert stored(warehouse, TRACK, "track_id", "energy") == [
        ("new", 0.5),
        ("old", None),
    ]


@pytest.mark.parametrize("older", [[], ["older"]])
def test_concurrent_loads_store_each_play_once(spark, warehouse, monkeypatch, older):
    load(PLAY, staged(spark, PLAY, map(play, older)), warehouse)
    read_barrier, calls = Barrier(2), []
    new_records = loading.new_records

    def synchronized_new_records(batch, existing_df, key, **options):
        if key == PLAY.key:
            calls.append(existing_df)
            if len(calls) <= 2:
                read_barrier.wait(60)
        return new_records(batch, existing_df, key, **options)

    monkeypatch.setattr(loading, "new_records", synchronized_new_records)
    batches = [
        staged(spark, PLAY, [play("both"), play(name), play("x", "")]) for name in "ab"
    ]
    results = parallel_map(spark, lambda batch: load(PLAY, batch, warehouse), batches)

    assert len(calls) == 3
    assert (
        calls[2].count() == 2
    ), "the later load looks only at what the earlier one appended"
    assert sorted(result.count for result in results) == [1, 2]
    assert stored(warehouse, PLAY, "play_id") == [
        (name,) for name in ("a", "b", "both", *older)
    ]
    assert warehouse.quarantine(PLAY.table).read().count() == 1


def make_hashed_play(track_id, played_at):
    play_id = md5(f"{track_id}-{played_at}".encode()).hexdigest()
    return {"play_id": play_id, "track_id": track_id, "played_at": played_at}


def test_load_deduplicates_ids_across_date_partitions(spark, warehouse, as_if_large):
    january = "2024-01-01T00:00:00.000Z"
    valid, moved, undated = (
        make_hashed_play(*args) for args in zip("abc", (january, TIME_TEXT, None))
    )
    existing = [
        valid,
        moved | {"played_at": january},
        undated,
        play("made up", january),
    ]
    load(PLAY, staged(spark, PLAY, existing), warehouse)
    maintain.compact_plays(warehouse.table(PLAY.table))
    load(
        PLAY,
        staged(
            spark, PLAY, [make_hashed_play("d", TIME_TEXT) | {"played_at": january}]
        ),
        warehouse,
    )

    hash_matches = [
        moved,
        undated,
        make_hashed_play("d", TIME_TEXT),
        make_hashed_play("new", TIME_TEXT),
    ]
    hash_mismatches = [valid | {"played_at": TIME_TEXT}, play("made up"), play("new")]
    counts = [
        load(PLAY, staged(spark, PLAY, batch), warehouse).count
        for batch in (hash_matches, hash_mismatches)
    ]
    assert counts == [1, 1]


def test_incremental_load_prunes_unrelated_date_partitions(
    spark, warehouse, as_if_large
):
    for time in ("2024-01-01T00:00:00.000Z", TIME_TEXT):
        load(PLAY, staged(spark, PLAY, [make_hashed_play("a", time)]), warehouse)
    [old_file] = Path(warehouse.path).glob("**/play_date=2024-01-01/*.parquet")
    # Corrupt the file so that the load fails if it reads this partition.
    old_file.write_text("not Parquet")
    batch = [make_hashed_play(track, TIME_TEXT) for track in "ab"]
    assert load(PLAY, staged(spark, PLAY, batch), warehouse).count == 1


def test_new_fact_table_is_partitioned_by_date_from_first_load(spark, warehouse):
    for plays in ([play("a"), play("b", None)], [play("c"), play("d"), play("a")]):
        load(PLAY, staged(spark, PLAY, plays), warehouse)
    files = warehouse.table(PLAY.table).read().inputFiles()
    assert sorted(Path(file).parent.name for file in files) == [
        *["play_date=2024-03-04"] * 2,
        "play_date=__HIVE_DEFAULT_PARTITION__",
    ]
    assert stored(warehouse, PLAY, "play_id") == [("a",), ("b",), ("c",), ("d",)]


def test_simultaneous_plays_by_different_listeners_are_not_deduplicated(
    spark, warehouse
):
    earlier = datetime(2024, 3, 4, 11)
    pages = [
        page(1, [item(), item(played_at="")]),
        page(2, [item()], fetched_at=earlier),
        page(3, [item()], listener=2),
    ]
    pages_df = make_df(spark, schemas.page_schema(), pages)

    assert [load_listener_plays(pages_df, warehouse).count for _ in range(2)] == [2, 0]
    plays = stored(warehouse, LISTENER_PLAY, "listener_id", "first_fetched_at")
    assert plays == [(1, earlier), (2, NOON)]
    assert warehouse.quarantine(LISTENER_PLAY.table).read().count() == 1
