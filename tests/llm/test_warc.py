"""WARC read and write tests. All pages and archives are synthetic; some are deliberately corrupt."""

import base64
import gzip
import hashlib
import zlib
from collections import Counter
from datetime import datetime, timezone

import pytest

from listenhouse.llm import warc
from listenhouse.llm.captures import assemble_captures, resolve_revisits
from tests.builders import make_df
from tests.compare import rows_of
from tests.llm.corpus import random_text, with_conflicting_columns

EDGE_CASE_PAYLOAD = "é🙂\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n"
PAGES = [
    (5, "https://example.com/a?b=c#d", "<p>same</p>"),
    (2, "https://example.org/é \r\nWARC-Type: x", "<p>same</p>"),
    (None, "https://example.org/nameless", "<p>same</p>"),
    (3, None, None),
    (4, "", ""),
    *[(6, "https://example.net/", EDGE_CASE_PAYLOAD)] * 2,
    (7, "https://example.net/long", random_text(1, 100_000)),
]


def pages(spark, rows):
    return with_conflicting_columns(
        make_df(spark, "page_id bigint, url string, html string", rows).repartition(2)
    )


def make_warc_record(record_type, record_id, *concurrent_ids, block=b""):
    fields = [
        f"WARC-Type: {record_type}",
        *(f"warc-concurrent-to: <{ref_id}>" for ref_id in concurrent_ids),
    ]
    fields += [f"WARC-Record-ID:\r\n <{record_id}>"] if record_id else []
    fields += ["Content-Type: application/http"] if block else []
    header = "\r\n".join(["WARC/1.0", *fields, f"Content-Length: {len(block)}", "", ""])
    return header.encode() + block + b"\r\n\r\n"


def read_captured_pages(spark, folder):
    def get_page_id(capture):
        raw_id = capture and capture.metadata[0].fields.get("page-id")
        return raw_id and int(raw_id)

    for capture in resolve_revisits(
        assemble_captures(warc.read_records(spark, folder))
    ).collect():
        assert len(capture.requests) == len(capture.metadata) == 1
        payload = bytes((capture.original or capture).response.payload)
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert capture.response.declared_digest == f"sha1:{digest}"
        yield get_page_id(capture), payload.decode(), get_page_id(capture.original)


def test_pages_round_trip_through_archives(spark, either_size, tmp_path):
    folder = str(tmp_path / "with space%20")
    warc.write_archives(pages(spark, PAGES), folder)
    original_ids = {5: 2, None: 2, 4: 3}
    assert Counter(read_captured_pages(spark, folder)) == Counter(
        (page_id, html or "", original_ids.get(page_id)) for page_id, _, html in PAGES
    )


def test_payloads_below_revisit_threshold_are_not_deduplicated(spark, tmp_path):
    warc.write_archives(pages(spark, PAGES[:5]), str(tmp_path), revisit_bytes=5)
    assert {
        row[0]: row[2] for row in read_captured_pages(spark, str(tmp_path)) if row[2]
    } == {5: 2, None: 2}


def test_archives_roll_over_and_use_one_gzip_member_per_record(spark, tmp_path):
    rows = [
        (page_id, f"http://example.com/{page_id}", random_text(page_id, 300))
        for page_id in range(20)
    ]
    capture_time = datetime(2024, 3, 4, 12, tzinfo=timezone.utc)
    archives = warc.write_archives(
        pages(spark, rows), str(tmp_path), capture_time, archive_bytes=5000
    ).collect()
    assert len(archives) == len(list(tmp_path.iterdir())) > 4
    assert sum(row.captures for row in archives) == 20

    remaining = next(tmp_path.iterdir()).read_bytes()
    members = []
    while remaining:
        decompressor = zlib.decompressobj(31)
        members.append(decompressor.decompress(remaining))
        remaining = decompressor.unused_data
    record_types = [
        member.split(b"\r\n")[1].removeprefix(b"WARC-Type: ") for member in members
    ]
    assert record_types[:4] == [b"warcinfo", b"request", b"response", b"metadata"]
    assert all(b"WARC-Date: 2024-03-04T12:00:00Z\r\n" in member for member in members)
    with pytest.raises(FileExistsError):
        warc.write_archives(pages(spark, rows), str(tmp_path))


def test_joins_records_across_files_regardless_of_reference_direction(spark, tmp_path):
    chunked = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n"
    chunked += b"2\r\nab\r\n1;x\r\nc\r\n0\r\n\r\n"
    primary_records = [
        make_warc_record("response", "r1", block=chunked),
        make_warc_record("response", "r2", "q2"),
    ]
    primary_records += [
        make_warc_record("resource", None),
        make_warc_record("warcinfo", "w"),
    ]
    related_records = [
        make_warc_record("request", "q1", "r1"),
        make_warc_record("metadata", "m1", "q1"),
    ] * 2
    related_records += [
        make_warc_record("request", "q2"),
        make_warc_record("metadata", "m2", "r2", "q2"),
    ]
    related_records += [
        make_warc_record("metadata", "m3", "r2"),
        make_warc_record("request", "q4", "lost"),
    ]
    (tmp_path / "a.warc").write_bytes(b"".join(primary_records))
    (tmp_path / "b.warc.gz").write_bytes(b"".join(map(gzip.compress, related_records)))

    captures = assemble_captures(warc.read_records(spark, str(tmp_path)))
    captures = captures.select(
        "response.payload", "requests.record_id", "metadata.record_id"
    )
    assert rows_of(captures.toDF("payload", "requests", "metadata")) == [
        (None, ["<q4>"], []),
        (b"", [], []),
        (b"", ["<q2>"], ["<m2>", "<m3>"]),
        (b"abc", ["<q1>"], ["<m1>"]),
    ]


def test_capture_with_many_related_records_is_split_across_rows(spark, tmp_path):
    records = [
        make_warc_record("response", "r"),
        *(make_warc_record("metadata", f"m{n}", "r") for n in range(300)),
    ]
    (tmp_path / "a.warc").write_bytes(b"".join(records))
    rows = assemble_captures(
        warc.read_records(spark, str(tmp_path)), row_companions=50
    ).collect()
    metadata_counts = [len(row.metadata) for row in rows if row.capture_id == "<r>"]
    assert sum(metadata_counts) == 300 and max(metadata_counts) < 80
    assert sum(row.response is not None for row in rows) == 1


def test_reads_corrupt_archive_up_to_first_invalid_record(spark, tmp_path):
    record = make_warc_record(
        "response", "r", block=b"HTTP/1.1 200 OK\r\n\r\n" + random_text(1, 200).encode()
    )
    (tmp_path / "cut.warc").write_bytes(record + record[:-50])
    (tmp_path / "cut.warc.gz").write_bytes(
        gzip.compress(record) + gzip.compress(record)[:-50]
    )
    (tmp_path / "noise.warc").write_bytes(record + b"noise")
    record_types = warc.read_records(spark, str(tmp_path)).select(
        "position", "record_type"
    )
    assert rows_of(record_types) == [(0, "response")] * 3 + [(1, "damaged")] * 3


def test_empty_input_writes_no_archives(spark, tmp_path):
    assert warc.write_archives(pages(spark, []), str(tmp_path)).count() == 0
    assert list(read_captured_pages(spark, str(tmp_path))) == []
