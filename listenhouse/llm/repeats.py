"""Exact substring deduplication of a corpus using sharded suffix arrays.

A suffix array of the whole corpus does not fit on one machine, so suffixes are partitioned by
content. A window's *anchor* (its minimizer) is the minimum hash of its half-length substrings, so
identical windows always share an anchor. A *segment* is a run of consecutive windows with the same
anchor. Segments whose anchor occurs only once cannot contain duplicates and are filtered out. The
rest are deduplicated and sharded by anchor, making identical windows adjacent in their shard's
suffix array.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    first,
    lit,
    pmod,
    struct,
    substring,
    xxhash64,
)

from listenhouse import scratch
from listenhouse.llm.arrays import (
    GOLDEN_GAMMA,
    MULTIPLIERS,
    concat_ranges,
    find_runs,
    slice_by_bytes,
)
from listenhouse.llm.documents import document_key, in_steps
from listenhouse.llm.suffix_array import suffix_array
from listenhouse.operators.joins import lookup_join

# Target text size per suffix array. The data for a single anchor may be at most twice this size.
SHARD_BYTES = 1 << 20
COMPARE_BATCH_SIZE = 4096
SPANS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))


@in_steps
def remove_repeats(
    docs: DataFrame, length: int = 200, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove every byte covered by a `length`-byte substring that occurs more than once.

    Texts are processed as UTF-8 bytes. All occurrences are removed, including overlapping ones and
    those within a single document. Substrings never cross document boundaries. Returns one row per
    input row with `doc_id`, `n_bytes`, the maximal removed `spans` (`start`, exclusive `end`) and
    the `kept` bytes. `kept` is binary because a span boundary may split a multi-byte character.

    Null text is treated as empty. Rows count as separate occurrences even if their ids are equal
    or null, so duplicate rows match each other. Texts are never truncated, other columns are
    ignored, and empty input returns no rows.
    """
    data = coalesce("text", lit("")).cast("binary")
    texts = docs.select(document_key().alias("owner"), data.alias("data"))
    repeated_windows = _find_repeated_windows(
        texts, length, (length + 1) // 2, shard_bytes
    )
    # The collected set is bounded: a document has at most one run per byte.
    runs_by_doc = repeated_windows.groupBy("owner").agg(
        collect_set(struct("start", "windows")).alias("cut")
    )

    def deduplicate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in slice_by_bytes(batch["data"]):
                yield _remove_repeats(batch[chunk], length)

    return (
        texts.join(runs_by_doc, "owner", "left")
        .select("owner.doc_id", "data", "cut")
        .mapInArrow(
            deduplicate_partition,
            "doc_id bigint, n_bytes bigint, spans array<struct<start: int, end: int>>, kept binary",
        )
    )


def _find_repeated_windows(
    texts: DataFrame, length: int, anchor_bytes: int, shard_bytes: int
) -> DataFrame:
    """Return runs (`owner`, `start`, `windows`) of windows that occur more than once in `data`."""
    with scratch.temporary(
        _build_segments(texts, length, anchor_bytes), "segments"
    ) as segments:
        shared_anchors = (
            segments.groupBy("anchor")
            .agg(F.sum("anchors").alias("seen"))
            .filter("seen > 1")
        )
        candidates = lookup_join(
            segments.drop("anchors"),
            shared_anchors.drop("seen"),
            ["anchor"],
            "left_semi",
        )
        candidates = scratch.materialize(candidates, "candidates")

    segment_bytes = col("windows") + (length - 1)
    distinct_segments = (
        candidates.groupBy("digest")
        .agg(
            (count("*") > 1).alias("has_copies"),
            first(struct("anchor", "owner", "start", "windows")).alias("any"),
        )
        .select("digest", "has_copies", "any.*")
    )
    # Use a sort-merge join: other strategies copy the full text once per segment.
    segment_data = texts.join(distinct_segments.hint("merge"), "owner").select(
        "anchor",
        "digest",
        "has_copies",
        "windows",
        substring("data", col("start") + 1, segment_bytes).alias("data"),
    )
    segment_data = scratch.materialize(segment_data, "pieces")

    bytes_per_anchor = segment_data.groupBy("anchor").agg(
        F.sum(segment_bytes).alias("bytes")
    )
    skewed_anchors = bytes_per_anchor.filter(col("bytes") > 2 * shard_bytes).select(
        "anchor"
    )
    skewed_anchors = scratch.materialize(skewed_anchors, "crowded-anchors")
    num_shards = math.ceil(
        (segment_data.agg(F.sum(segment_bytes)).first()[0] or 1) / shard_bytes
    )
    if anchor_bytes == length or skewed_anchors.isEmpty():
        repeated = _sort_suffixes(segment_data, length, num_shards)
    else:
        # Skew arises when a common passage appears in many different contexts. Re-anchoring on
        # the full window spreads these windows across shards and shuffles identical ones once.
        unskewed_segments = lookup_join(
            segment_data, skewed_anchors, ["anchor"], "left_anti"
        )
        skewed_segments = lookup_join(
            segment_data, skewed_anchors, ["anchor"], "left_semi"
        )
        replicated_data = explode(
            array_repeat("data", col("has_copies").cast("int") + 1)
        )
        skewed_texts = skewed_segments.select(
            col("digest").alias("owner"), replicated_data.alias("data")
        )
        repeated = _sort_suffixes(unskewed_segments, length, num_shards).union(
            _find_repeated_windows(skewed_texts, length, length, shard_bytes)
        )

    repeated = scratch.materialize(
        repeated.toDF("digest", "offset", "run").distinct(), "repeated"
    )
    occurrences = candidates.select("digest", "owner", "start")
    return lookup_join(occurrences, repeated, ["digest"], "inner").select(
        "owner",
        (col("start") + col("offset")).alias("start"),
        col("run").alias("windows"),
    )


def _build_segments(texts: DataFrame, length: int, anchor_bytes: int) -> DataFrame:
    """Return each segment's location, anchor, anchor occurrence count and 128-bit digest."""

    def segment_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in slice_by_bytes(batch["data"]):
                yield from _split_into_segments(batch[chunk], length, anchor_bytes)

    owner_type = texts.schema["owner"].dataType.simpleString()
    return texts.mapInArrow(
        segment_partition,
        f"owner {owner_type}, start int, windows int, anchor bigint, anchors int, digest binary",
    )


def _split_into_segments(
    batch: pa.RecordBatch, length: int, anchor_bytes: int
) -> Iterator[pa.RecordBatch]:
    texts = batch["data"].to_pylist()
    sizes = np.array([len(text) for text in texts])
    if sizes.max() < length:
        return
    data = b"".join(texts)
    text_ends = np.cumsum(sizes)
    hashes_per_window = length - anchor_bytes + 1
    hashes = _sliding_hashes(data, anchor_bytes)
    anchors = _sliding_minima(hashes, hashes_per_window)

    # Also split at text boundaries, and cap segments in periodic text at the usual maximum size.
    has_windows = sizes >= length
    is_boundary = np.append(True, np.append(anchors[1:] != anchors[:-1], True))
    is_boundary[(text_ends - sizes)[has_windows]] = is_boundary[
        text_ends[has_windows] - length + 1
    ] = True
    bounds = is_boundary.nonzero()[0]
    split_counts = (np.diff(bounds) - 1) // hashes_per_window + 1
    bounds = np.append(
        bounds[:-1].repeat(split_counts)
        + concat_ranges(0, split_counts) * hashes_per_window,
        bounds[-1],
    )
    row_indices = text_ends.searchsorted(bounds[:-1], side="right")
    within_text = bounds[:-1] + length <= text_ends[row_indices]
    row_indices = row_indices[within_text]
    starts = bounds[:-1][within_text]
    stops = bounds[1:][within_text]

    # An anchor that slides out of any window but its segment's last must occur again in the segment.
    anchor_exits = (hashes[: len(anchors)] == anchors).nonzero()[0]
    digests = [
        xxhash.xxh3_128_digest(data[start:end])
        for start, end in zip(starts.tolist(), (stops + length - 1).tolist())
    ]
    yield pa.record_batch(
        {
            "owner": batch["owner"].take(row_indices),
            "start": (starts - (text_ends - sizes)[row_indices]).astype(np.int32),
            "windows": (stops - starts).astype(np.int32),
            "anchor": anchors[starts],
            "anchors": np.int32(
                1
                + anchor_exits.searchsorted(stops - 1)
                - anchor_exits.searchsorted(starts)
            ),
            "digest": pa.array(digests, pa.binary()),
        }
    )


def _sliding_hashes(data: bytes, width: int) -> np.ndarray:
    """Hash every `width`-byte substring by repeatedly combining hashes of two shorter ones."""
    current_width = 8 if width >= 8 else 1
    hashes = (
        np.ndarray(len(data) - current_width + 1, f"<u{current_width}", data, strides=1)
        * GOLDEN_GAMMA
    )
    while current_width < width:
        step = min(current_width, width - current_width)
        hashes ^= hashes >> 29
        combined = hashes[:-step] * MULTIPLIERS[0]
        combined += hashes[step:]
        hashes = combined
        current_width = current_width + step
    return hashes.view(np.int64)


def _sliding_minima(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _sort_suffixes(segments: DataFrame, length: int, num_shards: int) -> DataFrame:
    """Return runs (`digest`, `start`, `windows`) of segment windows that occur more than once."""

    def find_shard_repeats(shard: pa.Table) -> pa.Table:
        texts = shard["data"].to_pylist()
        window_counts = shard["windows"].to_numpy().astype(np.int64)
        windows = sliding_window_view(np.frombuffer(b" ".join(texts), np.uint8), length)
        segment_starts = np.cumsum(window_counts + length) - (window_counts + length)
        is_window, is_repeat = np.zeros((2, len(windows) + length), bool)
        is_window[concat_ranges(segment_starts, window_counts)] = True
        is_repeat[is_window] = shard["has_copies"].to_numpy().repeat(window_counts)

        order = suffix_array(texts)
        order = order[is_window[order]]
        for offset in range(0, len(order), COMPARE_BATCH_SIZE):
            positions = order[offset : offset + COMPARE_BATCH_SIZE + 1]
            contents = windows[positions]
            equals_next = (contents[1:] == contents[:-1]).all(axis=1)
            is_repeat[positions[1:][equals_next]] = is_repeat[
                positions[:-1][equals_next]
            ] = True

        starts, lengths = find_runs(is_repeat)
        starts, lengths = starts[is_repeat[starts]], lengths[is_repeat[starts]]
        segment_indices = segment_starts.searchsorted(starts, side="right") - 1
        return pa.table(
            {
                "digest": shard["digest"].take(segment_indices),
                "start": (starts - segment_starts[segment_indices]).astype(np.int32),
                "windows": lengths.astype(np.int32),
            }
        )

    return (
        segments.withColumn("shard", pmod(xxhash64("anchor"), lit(num_shards)))
        .drop("anchor")
        .groupBy("shard")
        .applyInArrow(find_shard_repeats, "digest binary, start int, windows int")
    )


def _remove_repeats(batch: pa.RecordBatch, length: int) -> pa.RecordBatch:
    texts = batch["data"].to_pylist()
    # Pack the row index into the high 32 bits of each offset to merge all intervals in one pass.
    row_indices = batch["cut"].value_parent_indices().to_numpy().astype(np.int64)
    starts, window_counts = (
        field.to_numpy() for field in batch["cut"].flatten().flatten()
    )
    starts = row_indices << 32 | starts
    order = starts.argsort()
    starts, ends = starts[order], np.maximum.accumulate(
        (starts + window_counts + length - 1)[order]
    )
    gaps = (starts[1:] > ends[:-1]).nonzero()[0]
    starts = np.append(starts[:1], starts[gaps + 1])
    ends = np.append(ends[gaps], ends[-1:])

    spans = [[] for _ in texts]
    for start, end in zip(starts.tolist(), ends.tolist()):
        spans[start >> 32].append((start & 0xFFFFFFFF, end & 0xFFFFFFFF))
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"].cast(pa.int64()),
            "n_bytes": [len(text) for text in texts],
            "spans": pa.array(spans, SPANS),
            "kept": pa.array(map(_remove_spans, texts, spans), pa.binary()),
        }
    )


def _remove_spans(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    bounds = [0, *(bound for span in spans for bound in span), len(text)]
    return b"".join(text[start:end] for start, end in zip(bounds[::2], bounds[1::2]))
