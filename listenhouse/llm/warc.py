"""Write pages to WARC archives and read WARC records.

Tasks stream whole files through PyArrow's file systems, so no archive is ever held in memory.
"""

import gzip
import io
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from itertools import chain, count
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, length, lit, struct
from pyspark.sql.pandas.types import from_arrow_schema

from listenhouse import scratch
from listenhouse.llm import warc_format
from listenhouse.llm.arrays import slice_by_bytes
from listenhouse.llm.documents import in_steps
from listenhouse.operators.joins import lookup_join
from listenhouse.sources.files import Folder

ARCHIVE_BYTES = 1 << 30
BATCH_BYTES = 4 << 20
GZIP_MAGIC = b"\x1f\x8b"
ARCHIVE_INFO = b"software: listenhouse\r\nformat: WARC File Format 1.1\r\n"
PAGE_TYPE = "text/html; charset=utf-8"
# Standard WARC profile for a revisit record with an identical payload.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "position": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "concurrent_to": pa.list_(pa.string()),
        "refers_to": pa.string(),
        "target_uri": pa.string(),
        "date": pa.string(),
        "first_line": pa.string(),
        "fields": pa.map_(pa.string(), pa.string()),
        "declared_digest": pa.string(),
        "payload_digest": pa.string(),
        "payload_bytes": pa.int64(),
        "payload": pa.binary(),
    }
)


@in_steps
def write_archives(
    pages: DataFrame,
    path: str,
    captured_at: datetime | None = None,
    revisit_bytes: int = 0,
    archive_bytes: int = ARCHIVE_BYTES,
) -> DataFrame:
    """Write each row (`page_id`, `url`, `html`) as a WARC capture in the new folder `path`.

    A capture consists of a request, a response with the UTF-8 HTML, and metadata with the page id.
    Payloads of at least `revisit_bytes` are deduplicated: the page with the smallest id gets a
    response record, and the others get a revisit record that refers to it. Returns one row per
    `archive` written, with its number of `captures` and `bytes`.

    Null HTML and URLs are treated as empty strings. Null ids sort last and are omitted from the
    metadata. Duplicate rows are written again with the same record ids. Pages are never
    truncated, extra columns are ignored, and empty input produces an empty folder.
    """
    folder = Folder(pages.sparkSession, path)
    if folder.names():
        raise FileExistsError(f"{folder.path} is not empty")
    folder.create()
    output_path = folder.path
    date = (
        f"{(captured_at or datetime.now()).astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"
    )

    payload = coalesce("html", lit("")).cast("binary")
    page = struct(isnull("page_id").alias("is_nameless"), "page_id", "url")
    df = pages.select(
        page.alias("page"), F.sha1(payload).alias("sha1"), payload.alias("payload")
    )
    digests = df.select("page", "sha1", length("payload").alias("size"))
    digests = scratch.materialize(digests, "payload-digests")
    originals = (
        digests.where(col("size") >= revisit_bytes)
        .groupBy("sha1")
        .agg(F.min("page").alias("original"), F.count("*").alias("pages"))
        .where("pages > 1")
        .drop("pages")
    )
    with_originals = lookup_join(
        df, scratch.materialize(originals, "originals"), ["sha1"], hot_in=digests
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        captures = (
            _serialize_capture(date, **row)
            for batch in batches
            for row_slice in slice_by_bytes(batch["payload"])
            for row in batch[row_slice].to_pylist()
        )
        for file_index, first_capture in zip(count(), captures):
            filename = (
                f"pages-{TaskContext.get().partitionId():06d}-{file_index:04d}.warc.gz"
            )
            yield _write_archive(
                output_path,
                filename,
                date,
                chain([first_capture], captures),
                archive_bytes,
            )

    # Sort so that a retried task writes the same archives under the same filenames.
    manifest = with_originals.sortWithinPartitions("sha1", "page").mapInArrow(
        write_partition, "archive string, captures bigint, bytes bigint"
    )
    return scratch.materialize(manifest, "archives")


def read_records(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Read all `.warc` and `.warc.gz` files under `path` into a DataFrame with `RECORD_SCHEMA`.

    `first_line` and `fields` come from the HTTP message or field list in a record's block. The
    payload is the HTTP body, or the whole block for non-HTTP records. Its size and base32 SHA-1
    are computed, not taken from a header. If `payloads` is false, the payload bytes are omitted.
    A corrupt archive ends with a row of type `damaged` that has the error in `first_line`.
    """
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
    )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for archive_path in chain.from_iterable(
            batch["path"].to_pylist() for batch in batches
        ):
            for position, row in enumerate(_read_archive(archive_path, payloads)):
                rows.append(row | {"archive": archive_path, "position": position})
                buffered_bytes += 1024 + len(row.get("payload") or b"")
                if buffered_bytes >= BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)

    return (
        reader.load(path)
        .select("path")
        .mapInArrow(read_partition, from_arrow_schema(RECORD_SCHEMA))
    )


def _serialize_capture(
    date: str, sha1: str, page: dict, payload: bytes, original: dict | None
) -> bytes:
    """Serialize the request, response (or revisit) and metadata records for one page."""
    uri = warc_format.header_uri(page["url"])
    response_id = _record_id(date, sha1, page)
    common_headers = {"WARC-Date": date, "WARC-Target-URI": uri}

    def serialize_concurrent(record_type: str, block: bytes) -> bytes:
        headers = common_headers | {"WARC-Concurrent-To": response_id}
        return warc_format.serialize_record(
            record_type, _record_id(record_type, response_id), headers, block
        )

    headers = common_headers | {
        "WARC-Payload-Digest": f"sha1:{warc_format.base32(bytes.fromhex(sha1))}"
    }
    http_head = warc_format.head(
        "HTTP/1.1 200 OK", {"Content-Type": PAGE_TYPE}, len(payload)
    )
    if original in (None, page):
        response = warc_format.serialize_record(
            "response", response_id, headers, http_head + payload
        )
    else:
        headers |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(date, sha1, original),
            "WARC-Refers-To-Target-URI": warc_format.header_uri(original["url"]),
            "WARC-Refers-To-Date": date,
        }
        response = warc_format.serialize_record(
            "revisit", response_id, headers, http_head
        )

    host, _, resource = uri.partition("#")[0].split("://", 1)[-1].partition("/")
    request = warc_format.head(f"GET /{resource} HTTP/1.1", {"Host": host}, 0)
    metadata = (
        b"" if page["is_nameless"] else f"page-id: {page['page_id']}\r\n".encode()
    )
    return (
        serialize_concurrent("request", request)
        + response
        + serialize_concurrent("metadata", metadata)
    )


def _record_id(*parts: object) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr(parts)).urn}>"


def _write_archive(
    folder: str, filename: str, date: str, captures: Iterator[bytes], archive_bytes: int
) -> pa.RecordBatch:
    """Write captures to a temporary file until it reaches `archive_bytes`, then rename it."""
    file_system, fs_path = _resolve_file_system(folder)
    headers = {"WARC-Date": date, "WARC-Filename": filename}
    warcinfo = warc_format.serialize_record(
        "warcinfo", _record_id(folder, filename, date), headers, ARCHIVE_INFO
    )
    temp_path = f"{fs_path}/.draft-{uuid.uuid4().hex}"
    num_captures = 0
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as file:
        bytes_written = file.write(warcinfo)
        for num_captures, capture in enumerate(captures, 1):
            bytes_written += file.write(capture)
            if bytes_written >= archive_bytes:
                break
    file_system.move(temp_path, f"{fs_path}/{filename}")
    return pa.record_batch(
        {
            "archive": [f"{folder}/{filename}"],
            "captures": [num_captures],
            "bytes": [bytes_written],
        }
    )


def _read_archive(archive_path: str, payloads: bool) -> Iterator[dict]:
    file_system, fs_path = _resolve_file_system(archive_path)
    with io.BufferedReader(
        file_system.open_input_stream(fs_path, compression=None), 1 << 20
    ) as file:
        stream = gzip.open(file) if file.peek(2)[:2] == GZIP_MAGIC else file
        try:
            for headers, block in warc_format.records(stream):
                yield _parse_record(headers, block, payloads)
        except (ValueError, EOFError, gzip.BadGzipFile, zlib.error) as error:
            yield {"record_type": "damaged", "first_line": str(error)}


def _parse_record(
    header_pairs: list[tuple[str, str]], block: bytes, payloads: bool
) -> dict:
    headers = dict(header_pairs)
    first_line = None
    fields = None
    payload = block
    content_type = headers.get("content-type", "")
    if content_type.startswith("application/http"):
        first_line, fields, payload = warc_format.parse_http(block)
    elif content_type.startswith("application/warc-fields"):
        fields = warc_format.parse_fields(block)
    return {
        "record_type": headers.get("warc-type"),
        "record_id": headers.get("warc-record-id"),
        "concurrent_to": [
            value for name, value in header_pairs if name == "warc-concurrent-to"
        ],
        "refers_to": headers.get("warc-refers-to"),
        "target_uri": headers.get("warc-target-uri"),
        "date": headers.get("warc-date"),
        "first_line": first_line,
        "fields": fields,
        "declared_digest": headers.get("warc-payload-digest"),
        "payload_digest": warc_format.payload_digest(payload),
        "payload_bytes": len(payload),
        "payload": payload if payloads else None,
    }


def _resolve_file_system(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to a PyArrow file system and path."""
    scheme, _, rest = path.partition(":")
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, '/:@')}"
    )
