import json
from urllib.parse import urlparse

import pytest

from listenhouse import schemas
from listenhouse.cli import main
from listenhouse.entities import ARTIST
from listenhouse.sources.warehouse import FolderWarehouse
from tests.builders import item, make_lookup, page, write_dataset, write_file
from tests.compare import rows_of


@pytest.fixture
def command(spark, tmp_path, capsys):
    """Return a CLI runner that resolves arguments starting with a slash under tmp_path."""

    def run(line):
        main(
            [f"{tmp_path}{arg}" if arg.startswith("/") else arg for arg in line.split()]
        )
        return capsys.readouterr().out

    (tmp_path / "json").mkdir()
    (tmp_path / "json" / "1.json").write_text(
        json.dumps({"items": [item("a"), item("b")]})
    )
    write_file(
        tmp_path / "lookups" / "1", schemas.LOOKUPS, [make_lookup(1, "a", key=1)]
    )
    assert "created fct_plays" in run("create --warehouse /core")
    pages_uri = run(
        "decode --input /json --json-files --decoded /decoded --warehouse /core"
    )
    (tmp_path / "pages").symlink_to(urlparse(pages_uri.strip()).path)
    return run


def keys(spark, warehouse_path):
    tracks_df = FolderWarehouse(spark, warehouse_path).table("dim_tracks").read()
    return rows_of(tracks_df.select("track_id", "key"))


def test_json_load_and_warehouse_maintenance_end_to_end(spark, tmp_path, command):
    output = command(
        "run --pages /pages --lookups /lookups --staging /staging --warehouse /core"
    )
    assert "fct_plays: appended 2 rows" in output
    assert "fct_plays: appended 0 rows" in command(
        "catch-up --staging /staging --warehouse /core"
    )

    write_file(
        tmp_path / "lookups" / "2",
        schemas.LOOKUPS,
        [make_lookup(2, "a"), make_lookup(3, "b", key=2)],
    )
    command("backfill --warehouse /core --lookups /lookups --development /development")
    assert keys(spark, tmp_path / "development") == [("a", None), ("b", 2)]
    command("fill-features --warehouse /core --lookups /lookups")
    assert keys(spark, tmp_path / "core") == [("a", 1), ("b", 2)]
    command("upsert track --staging /staging --warehouse /core")
    assert keys(spark, tmp_path / "core") == [("a", 1), ("b", None)]
    command("promote --development /development --warehouse /core")
    assert keys(spark, tmp_path / "core") == [("a", None), ("b", 2)]

    assert "appended 0 rows" in command("recover --warehouse /core")
    assert "fct_plays: kept 2 rows" in command("compact --warehouse /core")
    assert "/fct_plays/data/" in command("unused --warehouse /core --staging /staging")
    assert "2024-03-01" in command("query monthly_top_tracks --input /core")
    command("query find_duplicate_ids --input /core --output /result")
    assert spark.read.parquet(f"{tmp_path}/result").isEmpty()


def test_extract_and_load_as_separate_steps(tmp_path, command):
    assert "staged" in command(
        "extract --pages /pages --lookups /lookups --staging /staging"
    )
    assert "dim_tracks: appended 2" in command(
        "load --staging /staging --warehouse /core --strict"
    )
    write_file(tmp_path / "artists", ARTIST.schema, [("ar",), ("other",)])
    assert "appended 1" in command(
        "load-file artist --input /artists --warehouse /core"
    )


def test_builds_listener_and_derived_tables(spark, tmp_path, command):
    assert "appended 2 rows" in command(
        "load-listeners --pages /pages --warehouse /core"
    )
    command("derive --pages /pages --warehouse /core")
    warehouse = FolderWarehouse(spark, tmp_path / "core")
    assert {"fct_listener_plays", "popularity_history", "play_mart"} < set(
        warehouse.table_names()
    )
    assert warehouse.table("album_credits").read().first()[:3] == ("al", "ar", 0)


def test_writes_models_and_summaries_to_warehouse(spark, tmp_path, command):
    features = dict.fromkeys(schemas.UNIT_FEATURES, 0.5)
    write_file(
        tmp_path / "lookups" / "2", schemas.LOOKUPS, [make_lookup(2, "b", **features)]
    )
    command(
        "run --pages /pages --lookups /lookups --staging /staging --warehouse /core"
    )
    command("cluster --lookups /lookups --warehouse /core")
    command("summarize --folder /core")
    table_names = "sound_centres", "sound_clusters", "daily_tracks", "summary_fct_plays"
    warehouse = FolderWarehouse(spark, tmp_path / "core")
    assert [warehouse.table(name).read().count() for name in table_names] == [
        1,
        1,
        1,
        2,
    ]


def test_restore_erase_and_query_day_option(tmp_path, command):
    pages = [
        page(n, [item(played_at="2024-06-01T10:00:00.0Z", artists=[f"no{n}"])], n)
        for n in (1, 2)
    ]
    write_dataset(tmp_path / "data", history_pages=pages, fct_plays=[("p", "a")])
    command("create --warehouse /old --rows-from /data")
    output = command(
        "restore --staging /none --pages /pages --lookups /lookups --warehouse /old"
    )
    assert "restored" in output
    assert "history_pages" in command("erase 1 7 --input /data --folder /old")
    assert "no2" in command("query recommend_artists --input /data --day 2024-06-02")
    with pytest.raises(SystemExit, match="takes no --day"):
        command("query load_plays --input /data --day 2024-06-02")


def test_catalog_warehouse_seeded_from_exports_accepts_loads(
    spark, tmp_path, database, command
):
    write_dataset(tmp_path / "exports", dim_tracks=[("a",), ("exported",)])
    command(f"create --warehouse catalog:{database} --rows-from /exports")
    command(f"stream --pages /pages --lookups /lookups --warehouse catalog:{database}")
    tracks_df = spark.table(f"{database}.dim_tracks").select("track_id", "name")
    assert rows_of(tracks_df) == [("a", None), ("b", "b"), ("exported", None)]


def test_streams_stop_after_processing_available_data(spark, tmp_path, command):
    command("stream --pages /pages --lookups /lookups --warehouse /core")
    command("follow sessions --input /pages --warehouse /core")
    assert keys(spark, tmp_path / "core") == [("a", 1), ("b", None)]
    assert (
        FolderWarehouse(spark, tmp_path / "core")
        .table("sessions")
        .read()
        .first()
        .listens
        == 2
    )
