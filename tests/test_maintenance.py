import math
from datetime import timedelta
from pathlib import Path

import pytest

from listenhouse import schemas
from listenhouse.entities import ARTIST, TRACK
from listenhouse.plans import backfill, maintain
from listenhouse.sources.folder_table import FolderTable
from tests.builders import DAY, NOON, make_df, make_lookup, staged
from tests.compare import rows_of


@pytest.fixture
def tracks(spark, tmp_path):
    rows = [
        *[{"track_id": "twice", "energy": 0.1}] * 2,
        {"track_id": "unknown", "energy": 0.2, "key": 2},
        {"track_id": None, "energy": 0.3},
    ]
    table = FolderTable(spark, tmp_path / "tracks")
    table.create(schemas.TRACKS, make_df(spark, schemas.TRACKS, rows))
    return table


@pytest.fixture
def lookups(spark):
    rows = [
        make_lookup(1, "twice", energy=0.7, key=7, tempo=70.0),
        make_lookup(2, "twice", key=8, tempo=math.nan),
        make_lookup(3, None, key=9),
        make_lookup(4, "not stored", key=10),
    ]
    return make_df(spark, schemas.LOOKUPS, rows)


def features(df, *extra_columns):
    return rows_of(df.select("track_id", "energy", "key", *extra_columns))


def test_backfill_overwrites_target_even_with_nulls(spark, tmp_path, tracks, lookups):
    before = tracks.current()
    target = FolderTable(spark, tmp_path / "development")
    for _ in range(2):
        backfill.backfill(tracks, lookups, target)
        assert features(target.read()) == [
            (None, None, None),
            *[("twice", None, 8)] * 2,
            ("unknown", None, None),
        ]
    assert tracks.current() == before
    with pytest.raises(ValueError, match="target of its own"):
        backfill.backfill(tracks, lookups, tracks)


def test_promote_preserves_tracks_loaded_after_backfill(
    spark, tmp_path, tracks, lookups
):
    dev_table = FolderTable(spark, tmp_path / "development")
    backfill.backfill(tracks, lookups, dev_table)
    tracks.append(
        lambda _: make_df(spark, schemas.TRACKS, [{"track_id": "since", "key": 5}])
    )

    assert features(backfill.promote(dev_table, tracks).rows, "promoted") == [
        (None, 0.3, None, False),
        ("since", None, 5, False),
        *[("twice", None, 8, True)] * 2,
        ("unknown", None, None, True),
    ]


def test_fill_null_features_updates_only_nulls_and_is_idempotent(tracks, lookups):
    expected = [
        (None, 0.3, None, 0),
        *[("twice", 0.1, 8, 2)] * 2,
        ("unknown", 0.2, 2, 0),
    ]
    assert (
        features(backfill.fill_null_features(tracks, lookups).rows, "filled_count")
        == expected
    )
    assert (
        backfill.fill_null_features(tracks, lookups)
        .rows.filter("filled_count > 0")
        .isEmpty()
    )
    assert features(tracks.read()) == [row[:-1] for row in expected]


def test_upsert_is_idempotent(spark, tracks, either_size):
    updates = [
        {"track_id": "twice", "energy": 0.9},
        {"track_id": "twice", "key": 1, "load_date": DAY + timedelta(1)},
        {"track_id": "new", "energy": 0.5},
        {"track_id": None, "energy": 0.6},
    ]
    expected = [
        (None, 0.3, None, "kept"),
        ("new", 0.5, None, "inserted"),
        ("twice", None, 1, "updated"),
        ("unknown", 0.2, 2, "kept"),
    ]
    batch_df = staged(spark, TRACK, updates)
    assert features(maintain.upsert(TRACK, batch_df, tracks).rows, "action") == expected
    maintain.upsert(TRACK, batch_df, tracks)
    assert features(tracks.read()) == [row[:-1] for row in expected]


def test_compaction_deduplicates_plays_and_writes_one_file_per_day(spark, tmp_path):
    later = NOON + timedelta(1)
    plays = FolderTable(spark, tmp_path / "plays")
    plays.create(schemas.PLAYS)
    for times in ([None, later, None], [NOON, later, None]):
        rows = [
            {"play_id": name, "played_at": time} for name, time in zip("abc", times)
        ]
        plays.append(lambda _: make_df(spark, schemas.PLAYS, rows))

    compacted_df = maintain.compact_plays(plays).rows.select(
        "play_id", "played_at", "removed_rows"
    )
    assert rows_of(compacted_df) == [("a", NOON, 1), ("b", later, 1), ("c", None, 1)]
    assert sorted(Path(file).parent.name for file in plays.read().inputFiles()) == [
        "play_date=2024-03-04",
        "play_date=2024-03-05",
        "play_date=__HIVE_DEFAULT_PARTITION__",
    ]
    assert maintain.compact_plays(plays).rows.filter("removed_rows > 0").isEmpty()
    assert plays.read().schema == schemas.PLAYS


def test_dimension_compaction_keeps_most_complete_row_per_id(spark, warehouse):
    rows = [
        ("a", "A", None),
        ("a", "C", "band"),
        ("a", "B", "band"),
        (None, "N"),
        (None, "M"),
    ]
    artists = warehouse.table(ARTIST.table)
    artists.append(lambda _: make_df(spark, ARTIST.schema, rows))

    compacted_df = maintain.compact_dimension(ARTIST, artists).rows
    assert rows_of(compacted_df) == [(None, "M", None, 1), ("a", "B", "band", 2)]
    assert (
        maintain.compact_dimension(ARTIST, artists)
        .rows.filter("removed_rows > 0")
        .isEmpty()
    )
