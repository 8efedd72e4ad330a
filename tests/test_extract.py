from datetime import timedelta

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit, raise_error

from listenhouse import schemas
from listenhouse.entities import ALBUM, ARTIST, PLAY, STAR, TRACK
from listenhouse.plans import extract
from listenhouse.sources.staging import StagingArea
from tests.builders import DAY, NOON, item, make_lookup, page, staged, write_file
from tests.compare import rows_of
from tests.settings import settings

NEXT_DAY = DAY + timedelta(1)
NEXT_NOON = NOON + timedelta(1)


@pytest.fixture
def run(spark, tmp_path, tmp_path_factory):
    """Return a function that extracts pages into a shared staging area and returns a snapshot."""

    def run_extract(pages, lookups=(), **options):
        landing_dir = tmp_path_factory.mktemp("landed")
        pages_path = write_file(landing_dir / "pages", schemas.page_schema(), pages)
        lookups_path = write_file(landing_dir / "lookups", schemas.LOOKUPS, lookups)
        extract.extract(spark, pages_path, lookups_path, tmp_path, **options)
        return StagingArea(spark, tmp_path).snapshot()

    return run_extract


def test_missing_item_fields_produce_nulls_or_no_row(run):
    episode = {"track": {"id": "episode"}}
    no_artists = item("uncredited", artists=[])
    null_first_artist = item("second only", artists=["second"])
    null_first_artist["track"]["album"]["artists"].insert(0, None)
    local_file = item(None, album=None, artists=[None])
    items = [
        None,
        {"played_at": "x"},
        episode,
        no_artists,
        null_first_artist,
        local_file,
    ]
    snapshot = run([page(1, items), page(2, None), page(3, [])])

    assert rows_of(snapshot.read(ALBUM).select("album_id")) == [
        (None,),
        ("al",),
        ("al",),
    ]
    assert rows_of(snapshot.read(ARTIST)) == [(None, None, "artist", DAY)]
    assert snapshot.read(TRACK).count() == 4
    assert rows_of(snapshot.read(PLAY).select("track_id", "album_id", "artist_id")) == [
        (None, None, None),
        ("episode", None, None),
        ("second only", "al", None),
        ("uncredited", "al", None),
    ]
    assert all(snapshot.read(entity).schema == entity.staged_schema for entity in STAR)


def test_tracks_take_all_features_from_latest_lookup(run, either_size):
    lookups = [
        make_lookup(9, "revised", NOON, energy=0.1, key=1),
        make_lookup(1, "revised", NEXT_NOON, energy=0.2, key=2),
        make_lookup(2, "revised", NEXT_NOON, energy=0.3),
        make_lookup(3, None, energy=0.4),
    ]
    snapshot = run(
        [page(1, [item("revised"), item("revised"), item("new"), item(None)])], lookups
    )
    assert rows_of(snapshot.read(TRACK).select("track_id", "energy", "key")) == [
        (None, None, None),
        ("new", None, None),
        *[("revised", 0.3, None)] * 2,
    ]


def test_rerun_overwrites_only_its_partitions_for_all_entities(run):
    first = run([page(1, [item("old")]), page(2, [item("kept")], fetched_at=NEXT_NOON)])
    second = run([page(3, [{"track": {"id": "new"}}])])

    assert rows_of(second.read(PLAY).select("track_id")) == [("kept",), ("new",)]
    assert list(second.days(ALBUM)) == [NEXT_DAY]
    assert (
        first.read(PLAY, [NEXT_DAY]).inputFiles()
        == second.read(PLAY, [NEXT_DAY]).inputFiles()
    )
    assert rows_of(first.read(PLAY, [DAY]).select("track_id")) == [("old",)]


def test_requested_partition_is_overwritten_even_without_new_rows(spark, tmp_path, run):
    run([page(1, [item("old")])])
    assert StagingArea(spark, tmp_path).unused_folders() == []
    snapshot = run([page(2, [item("other day")], fetched_at=NEXT_NOON)], days=[DAY])
    assert snapshot.latest_day() is None
    assert snapshot.read(PLAY).isEmpty()
    assert len(StagingArea(spark, tmp_path).unused_folders()) == 2 * len(STAR)


def test_prunes_page_partitions_to_requested_days(spark, tmp_path):
    pages_dir = tmp_path / "pages"
    write_file(
        pages_dir / f"fetch_date={DAY}" / "1",
        schemas.page_schema(),
        [page(1, [item()])],
    )
    # Write a deliberately corrupt file that would fail the job if it were read.
    (pages_dir / f"fetch_date={NEXT_DAY}").mkdir()
    (pages_dir / f"fetch_date={NEXT_DAY}" / "2").write_text("not Parquet")
    result = extract.extract(
        spark, pages_dir, "unused", tmp_path / "staging", [PLAY], [DAY]
    )
    assert result.days == [DAY]


def test_unordered_pages_produce_one_file_per_day(spark, tmp_path):
    for page_id in range(4):
        pages = [page(page_id, [item()], fetched_at=time) for time in (NOON, NEXT_NOON)]
        write_file(tmp_path / "pages" / str(page_id), schemas.page_schema(), pages)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1"}):
        result = extract.extract(
            spark, tmp_path / "pages", "unused", tmp_path / "staging", [PLAY]
        )
    assert len(result.frames.read(PLAY).inputFiles()) == 2


def test_staging_is_atomic_across_entities(spark, tmp_path):
    staging = StagingArea(spark, tmp_path)
    staging.stage({ARTIST: staged(spark, ARTIST, [("old",)])})
    failing_df = staged(spark, PLAY, [("p",)]).withColumn(
        "track_id", raise_error(lit("lost"))
    )
    with pytest.raises(PySparkException, match="lost"):
        staging.stage({ARTIST: staged(spark, ARTIST, [("new",)]), PLAY: failing_df})
    assert rows_of(staging.snapshot().read(ARTIST).select("artist_id")) == [("old",)]


def test_page_schema_rejects_unknown_item_field():
    with pytest.raises(schemas.SchemaMismatchError, match="genre"):
        schemas.page_schema(["track.genre"])
