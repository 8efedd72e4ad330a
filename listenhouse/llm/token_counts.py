"""Count tokens, caching the results so that a tokenizer never re-encodes the same text."""

import hashlib
import os
import uuid
from collections.abc import Callable, Iterator, Sized
from dataclasses import dataclass
from functools import partial
from importlib.metadata import version
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    lit,
    make_valid_utf8,
    octet_length,
    sha2,
    unhex,
)
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from listenhouse import scratch
from listenhouse.llm.arrays import slice_by_bytes
from listenhouse.llm.documents import prefiltered_join, document_key, in_steps, without
from listenhouse.operators.incremental import prefilter_stored_rows
from listenhouse.operators.joins import lookup_join
from listenhouse.sources.files import Folder

Encoder = Callable[[list[str]], list[Sized]]

# Tokenizer library for each vocabulary file extension.
LIBRARIES = {".json": "tokenizers", ".model": "sentencepiece"}
CACHE_SCHEMA = "digest binary, n_tokens bigint"
# Byte-level tokenizers encode each distinct word only once per chunk of this size.
WORD_DEDUP_BYTES = 16 << 20


@dataclass(frozen=True)
class Vocabulary:
    """The contents of a tokenizer file, serialized with tasks so executors need no local copy."""

    library: str
    content: bytes

    @classmethod
    def read(cls, name: str, folder: str | None = None) -> "Vocabulary":
        """Load file `name` from `folder` (default: the `TOKENIZER_DIR` environment variable)."""
        path = Path(folder or os.environ["TOKENIZER_DIR"], name)
        if path.suffix not in LIBRARIES:
            raise ValueError(f"{path} is none of {', '.join(LIBRARIES)}")
        return cls(LIBRARIES[path.suffix], path.read_bytes())

    @property
    def digest(self) -> str:
        """SHA-256 of the file contents and the tokenizer library's name and version."""
        library_version = f"{self.library} {version(self.library)}\n"
        return hashlib.sha256(library_version.encode() + self.content).hexdigest()

    def counter(self) -> Callable[[pa.Array], np.ndarray]:
        """Return a function that counts tokens without truncating or adding special tokens."""
        if self.library == "sentencepiece":
            processor = SentencePieceProcessor(model_proto=self.content)
            return partial(_count_tokens, partial(processor.encode, num_threads=1))
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_buffer(self.content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        encode = partial(tokenizer.encode_batch_fast, add_special_tokens=False)
        return partial(
            _count_tokens_by_word if _splits_into_words(tokenizer) else _count_tokens,
            encode,
        )


class CountCache:
    """Token counts keyed by text SHA-256, stored in one Parquet directory per vocabulary digest.

    Each run writes to its own staging directory and commits it with a rename. Concurrent or failed
    runs are therefore safe; at worst, a count is stored twice.
    """

    def __init__(self, spark: SparkSession, path: str, vocabulary: Vocabulary):
        self._spark = spark
        self._root = Folder(spark, path) / vocabulary.digest
        self._root.create()

    def read(self) -> DataFrame:
        reader = self._spark.read.schema(CACHE_SCHEMA).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(self._root.path)

    def append(self, counts: DataFrame) -> None:
        run_id = uuid.uuid4().hex
        staging_dir = self._root / f"_draft-{run_id}"
        counts.write.parquet(staging_dir.path)
        staging_dir.rename(self._root / run_id)


@in_steps
def count_tokens(
    docs: DataFrame,
    vocabulary: Vocabulary,
    cache_path: str,
    normalise: Callable[[Column], Column] = make_valid_utf8,
) -> DataFrame:
    """Return `doc_id`, `n_bytes`, `n_tokens` and a `was_cached` flag for each row.

    Texts are hashed and counted after applying `normalise`, with null treated as empty. The default
    only replaces invalid UTF-8, so counts reflect the original text. Each distinct uncached text is
    encoded once, in full, and its count is appended to the cache. Duplicate rows and null ids are
    preserved, other columns are ignored, and empty input returns no rows.
    """
    cache = CountCache(docs.sparkSession, cache_path, vocabulary)
    texts = docs.select(
        document_key(), normalise(coalesce("text", lit(""))).alias("text")
    )
    digest = unhex(sha2("text", 256)).alias("digest")
    digests = texts.select(
        "doc", digest, octet_length("text").cast("bigint").alias("n_bytes")
    )
    digests = scratch.materialize(digests, "digests")
    cached_counts = prefilter_stored_rows(digests, cache.read(), ["digest"])
    cached_counts = cached_counts.groupBy("digest").agg(
        F.min("n_tokens").alias("n_tokens")
    )
    distinct_digests = digests.groupBy("digest").agg(F.min("doc").alias("doc"))
    distinct_digests = scratch.materialize(
        distinct_digests.join(cached_counts, "digest", "left"), "distinct-texts"
    )

    counts = distinct_digests.drop("doc").dropna().withColumn("was_cached", lit(True))
    cache_misses = distinct_digests.filter("n_tokens IS NULL").select("doc")
    if num_misses := cache_misses.count():
        # Filter texts using the smaller key set: the cache misses or their complement.
        if 2 * num_misses < digests.count():
            texts = prefiltered_join(texts, cache_misses)
        else:
            excluded_keys = (
                digests.select("doc").distinct().join(cache_misses, "doc", "left_anti")
            )
            texts = without(texts, scratch.materialize(excluded_keys, "known-texts"))
        new_counts = _encode(texts.select(digest, "text"), vocabulary)
        new_counts = scratch.materialize(new_counts.distinct(), "fresh-counts")
        cache.append(new_counts)
        counts = counts.unionByName(new_counts.withColumn("was_cached", lit(False)))
    return lookup_join(digests, counts, ["digest"]).select(
        "doc.doc_id", "n_bytes", "n_tokens", "was_cached"
    )


def _count_tokens(encode: Encoder, texts: pa.Array) -> np.ndarray:
    counts = (
        len(ids)
        for chunk in slice_by_bytes(texts)
        for ids in encode(texts[chunk].to_pylist())
    )
    return np.fromiter(counts, np.int64)


def _count_tokens_by_word(encode: Encoder, texts: pa.Array) -> np.ndarray:
    """Count tokens like `_count_tokens`, but encode each distinct word only once.

    Texts are split wherever a space or newline follows a visible ASCII character.
    """
    text_bytes = texts.cast(pa.large_binary()).to_pylist()
    data = np.frombuffer(b"".join(text_bytes), np.uint8)
    text_offsets = np.cumsum([0, *map(len, text_bytes)])
    is_boundary = np.zeros(len(data) + 1, bool)
    before = data[:-1]
    after = data[1:]
    is_boundary[1:-1] = (
        (before > 0x20) & (before < 0x7F) & ((after == 0x20) | (after == 0x0A))
    )
    is_boundary[text_offsets] = True
    word_offsets = is_boundary.nonzero()[0]
    words = pa.LargeStringArray.from_buffers(
        len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(data)
    )
    words = words.dictionary_encode()
    counts = _count_tokens(encode, words.dictionary)[words.indices.to_numpy()]
    return np.diff(
        np.append(0, counts.cumsum())[word_offsets.searchsorted(text_offsets)]
    )


def _splits_into_words(tokenizer: Tokenizer) -> bool:
    """Return whether the tokenizer splits at every boundary used by `_count_tokens_by_word`."""
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and not any(
            token.rstrip or token.content.split() != [token.content]
            for token in added_tokens
        )
    )


def _encode(texts: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    def count_partition_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counter = None
        for batch in batches:
            counter = counter or vocabulary.counter()
            for chunk in slice_by_bytes(batch["text"], WORD_DEDUP_BYTES):
                counts = counter(batch["text"][chunk])
                yield pa.record_batch(
                    {"digest": batch["digest"][chunk], "n_tokens": counts}
                )

    return texts.mapInArrow(count_partition_tokens, CACHE_SCHEMA)
