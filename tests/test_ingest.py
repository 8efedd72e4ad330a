import json
import os
from datetime import datetime

import pytest
from pyspark.sql.functions import spark_partition_id

from listenhouse import schemas
from listenhouse.definitions import load_statement
from listenhouse.plans import ingest, queries
from listenhouse.sources import landing
from listenhouse.sources.folder_table import FolderTable
from tests import awkward
from tests.builders import NOON, TIME_TEXT, make_df, item, write_dataset, write_file
from tests.compare import assert_tables_equal, rows_of, run_duckdb_sql

# Synthetic response bodies, grouped by expected status. Most are deliberately malformed.
BODIES = {
    "readable": [
        '{"items": []}',
        ' \n{"x": [1, {}], "items": [null]}\n',
        '{"error": 1, "items": []}',
    ],
    "refused": [
        '{"error": {"status": 429}}',
        '{"error": false}',
        '{"error": "", "items": null}',
        '{"items": 5, "error": "busy"}',
        '{"items": {"a": [1]}, "error": "busy"}',
    ],
    "broken": [
        *(
            None,
            "",
            " ",
            "<html></html>",
            "null",
            "5",
            "{}",
            '{"error": null}',
            '{"Items": []}',
        ),
        *(
            '{"items": {}}',
            '{"items": ""}',
            '{"items": "[]"}',
            '[{"items": []}]',
            "{'items': []}",
        ),
        *(
            '{"items": []',
            '{"items": [',
            '{"items": [],}',
            '{"items": []},',
            '{"items": []}]',
        ),
        *(
            '{"items": []} x',
            '{"items": []}{}',
            '{"items": []},{}]',
            '{"error": {"status": 429}',
        ),
        *(
            '{"items": [], "x": NaN}',
            '{"items": [], "x": "a\nb"}',
            '{"items": [], "x": ["a"',
        ),
        *(
            '{"items": {"error": 1}}',
            '{"x": {"items": []}}',
            '{"items": [{"played_at": "20',
        ),
    ],
}


def responses(spark, bodies):
    return make_df(
        spark, schemas.RESPONSES, [(n, 1, NOON, body) for n, body in enumerate(bodies)]
    )


@pytest.mark.parametrize("fields", [(), ("played_at",)])
def test_decoding_requires_a_single_complete_json_object(spark, fields):
    expected = {body: status for status, bodies in BODIES.items() for body in bodies}
    decoded = landing.decode_responses(responses(spark, expected), fields).collect()
    assert {row.body: row.status for row in decoded} == expected
    assert all(
        (row["items"] is not None) == (row.status == "readable") for row in decoded
    )


def test_body_truncated_at_any_offset_is_marked_broken(spark):
    body = json.dumps(
        {"error": 1, "items": [item(), None, item()], "more": [{"a": "]}"}]}
    )
    decoded_df = landing.decode_responses(
        responses(spark, [body[:n] for n in range(len(body))])
    )
    assert rows_of(decoded_df.select("status").distinct()) == [("broken",)]


def test_records_preserve_position_and_use_first_album_artist(spark, tmp_path):
    play_item = item('é\n"🎵', artists=["first", "second"])
    play_item["track"] |= {
        "artists": [{"id": "of the track"}],
        "popularity": 7,
        "ID": "ignored",
    }
    body = json.dumps({"items": [None, {"track": None}, play_item, {"track": {}}]})
    folder = write_dataset(tmp_path, history_responses=[(9, 1, NOON, body)] * 2)
    assert rows_of(queries.read_history_json(spark, folder)) == [
        (9, 2, TIME_TEXT, 'é\n"🎵', 'é\n"🎵', 7, "al", "2020", "first"),
        (9, 3, *[None] * 7),
    ]


def test_unreadable_responses_are_quarantined_once(spark, tmp_path):
    raw_df = responses(spark, ['{"items": []}', "<html>", '{"error": 1}'])
    quarantine = FolderTable(spark, tmp_path / "quarantine")
    for run in ("first", "second"):
        pages_path = ingest.decode_to_pages(
            raw_df.union(raw_df), tmp_path / run, quarantine
        )
        assert rows_of(landing.read_pages(spark, pages_path)) == [(0, 1, NOON, [])]
    assert rows_of(quarantine.read().select("response_id", "body", "status")) == [
        (1, "<html>", "broken"),
        (2, '{"error": 1}', "refused"),
    ]


def test_responses_load_into_all_four_tables(spark, tmp_path):
    body = json.dumps({"items": [item("abc", "2022-09-11T10:00:00.123Z")]})
    response_rows = [(1, 1, NOON, body), (2, 1, NOON, body[:-1])]
    folder = write_dataset(
        tmp_path, history_responses=response_rows, dim_artists=[("ar",)]
    )
    assert rows_of(queries.load_history_json(spark, folder)) == [
        ("dim_albums", "al"),
        ("dim_tracks", "abc"),
        ("fct_plays", "8502036994450679beccebbc72b2674e"),
    ]


def test_json_load_matches_page_load(spark, awkward_data, tmp_path):
    tables = awkward.generate_tables()
    tables["history_responses"] = [
        (
            page["page_id"],
            page["listener_id"],
            page["fetched_at"],
            json.dumps(page, default=str),
        )
        for page in tables.pop("history_pages")
    ]
    loaded_df = queries.load_history_json(spark, write_dataset(tmp_path, **tables))
    reference_sql = load_statement("listenhouse.plans", "run_extract_and_load")
    assert_tables_equal(loaded_df, run_duckdb_sql(awkward_data, reference_sql))


def test_reads_json_files_as_responses(spark, tmp_path, as_if_large):
    file = tmp_path / "listener_id=5" / "page.json"
    file.parent.mkdir()
    file.write_text('{\n"items": []\n}')
    os.utime(file, (0, 1_710_037_800))
    raw_df = landing.read_response_files(spark, tmp_path)
    assert raw_df.dtypes == schemas.empty_dataframe(spark, schemas.RESPONSES).dtypes
    modified_at = datetime(2024, 3, 10, 2, 30)
    assert rows_of(raw_df.drop("response_id")) == [(5, modified_at, file.read_text())]
    assert landing.read_response_files(spark, file).first().listener_id == 0


def test_single_row_group_is_repartitioned_across_cores(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(landing, "SPREAD_FROM_BYTES", 0)
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 4)
    path = write_file(
        tmp_path / "responses", schemas.RESPONSES, [(1, 1, NOON, "{}")] * 40
    )
    partition_sizes = (
        landing.read_responses(spark, path).groupBy(spark_partition_id()).count()
    )
    assert rows_of(partition_sizes) == [(partition_id, 10) for partition_id in range(4)]
