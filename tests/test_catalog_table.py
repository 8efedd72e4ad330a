from datetime import date

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit, raise_error

from listenhouse import schemas
from listenhouse.entities import ALBUM, ARTIST, PLAY, STAR, TRACK
from listenhouse.plans import backfill, maintain, runs, setup
from listenhouse.plans.load import load
from listenhouse.sources.dataset import Dataset
from listenhouse.sources.table import TableNotFoundError
from listenhouse.sources.warehouse import open_warehouse
from tests.builders import NOON, TIME_TEXT, make_df, make_lookup, staged
from tests.compare import assert_tables_equal, rows_of


@pytest.fixture
def core(spark, database):
    return open_warehouse(spark, f"catalog:{database}")


def test_catalog_and_folder_warehouses_load_identical_rows(spark, core, awkward_data):
    dataset = Dataset(spark, awkward_data)
    folder_warehouse = dataset.sandbox(*STAR)
    setup.create_tables(core, {entity: dataset.stored(entity) for entity in STAR})
    for warehouse in (core, folder_warehouse):
        runs.catch_up(dataset.staged_files(), warehouse)

    assert setup.create_tables(core) == []
    assert runs.load_days(dataset.staged_files(), core).records().isEmpty()
    assert core.table_names() == folder_warehouse.table_names()
    for name in core.table_names():
        assert_tables_equal(
            spark.table(f"{core.database}.{name}"),
            folder_warehouse.table(name).read().toArrow(),
        )
        assert (
            core.table(name).properties() == folder_warehouse.table(name).properties()
        )


def test_load_does_not_create_missing_table(spark, core):
    with pytest.raises(TableNotFoundError, match="dim_artists"):
        load(ARTIST, staged(spark, ARTIST, [("a",)]), core)
    assert core.table_names() == []


def test_large_play_load_works_on_unpartitioned_table(spark, core, as_if_large):
    setup.create_tables(core)
    plays = staged(
        spark, PLAY, [{"play_id": "timed", "played_at": TIME_TEXT}, ("timeless",)]
    )
    assert [load(PLAY, plays, core).count for _ in range(2)] == [2, 0]


def test_orc_table_with_reordered_columns_allows_append_but_not_rewrite(spark, core):
    albums = core.table(ALBUM.table)
    columns = "album_type STRING, name STRING, album_id STRING, release_date DATE"
    spark.sql(f"CREATE TABLE {albums.name} ({columns}) USING orc")

    load(ALBUM, staged(spark, ALBUM, [("id", "name", "2020", "single")]), core)
    with pytest.raises(ValueError, match="not a plain Parquet table"):
        maintain.compact_dimension(ALBUM, albums)
    assert rows_of(albums.read()) == [("single", "name", "id", date(2020, 1, 1))]


def test_legacy_track_table_supports_schema_evolution_load_and_backfill(spark, core):
    tracks = core.table(TRACK.table)
    dev_table = core.table("development")
    tracks.create(schemas.TRACKS[:4], make_df(spark, schemas.TRACKS[:4], [("old",)]))
    assert [setup.add_missing_columns(core, TRACK) for _ in range(2)] == [
        list(schemas.FEATURES),
        [],
    ]
    load(TRACK, staged(spark, TRACK, [{"track_id": "new", "key": 1}]), core)

    for key in (2, 3):
        lookups = make_df(spark, schemas.LOOKUPS, [make_lookup(1, "old", key=key)])
        backfill.backfill(tracks, lookups, dev_table)
        assert rows_of(dev_table.read()["track_id", "key"]) == [
            ("new", None),
            ("old", key),
        ]
    assert rows_of(tracks.read()["track_id", "key"]) == [("new", 1), ("old", None)]


def test_rewrite_is_atomic_and_retains_old_files(spark, core):
    plays = core.table(PLAY.table)
    plays.create(
        PLAY.schema,
        make_df(spark, PLAY.schema, [{"play_id": "p", "played_at": NOON}] * 2),
    )
    original_folders = plays.folders()

    maintain.compact_plays(plays)
    assert plays.unused_folders() == original_folders
    assert spark.read.parquet(*original_folders).count() == 2
    with pytest.raises(PySparkException, match="lost"):
        plays.rewrite(lambda df: df.withColumn("track_id", raise_error(lit("lost"))))
    assert rows_of(spark.table(plays.name)) == [("p", None, None, None, NOON)]
