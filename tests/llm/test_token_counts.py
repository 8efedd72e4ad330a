import os
from collections import Counter
from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import trim
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from listenhouse.llm.token_counts import CountCache, Vocabulary, count_tokens
from tests.compare import rows_of
from tests.llm.corpus import make_documents, random_text

BYTES = "byte_bpe_50k.json"
PIECES = "piece_bpe_32k.model"
TEXTS = [
    None,
    "",
    "  two\n\n lines ",
    "a<|endoftext|>b <s>",
    "e\u0301 é 🙂 字",
    random_text(1, 30_000),
]
ROWS = [
    *enumerate(TEXTS),
    *[(9, "copied text")] * 2,
    (10, "copied text"),
    (None, "no id"),
]


@cache
def library(name):
    path = str(Path(os.environ["TOKENIZER_DIR"], name))
    return (
        SentencePieceProcessor(model_file=path)
        if name == PIECES
        else Tokenizer.from_file(path)
    )


def reference_token_count(name, text):
    return len(
        library(name).encode(
            text, **{} if name == PIECES else {"add_special_tokens": False}
        )
    )


@pytest.mark.parametrize("name", [BYTES, "word_bpe_49k.json"])
def test_counts_match_reference_for_whitespace_and_special_tokens(name):
    token_counter = Vocabulary.read(name).counter()
    parts = [*"  \n\n\t\r\x1c\x85\xa0\u3000a1.é'", "'s", "the", "<|endoftext|>"]

    @settings(deadline=None, database=None, max_examples=300)
    @given(st.lists(st.lists(st.sampled_from(parts)).map("".join), min_size=1))
    def assert_counts_match(texts):
        assert token_counter(pa.array(texts)).tolist() == [
            reference_token_count(name, text) for text in texts
        ]

    assert_counts_match()


@pytest.mark.parametrize("name", [BYTES, PIECES])
def test_counts_match_reference_tokenizer(spark, either_size, tmp_path, name):
    counts_df = count_tokens(
        make_documents(spark, ROWS), Vocabulary.read(name), tmp_path
    )
    assert Counter(rows_of(counts_df)) == Counter(
        (
            doc_id,
            len((text or "").encode()),
            reference_token_count(name, text or ""),
            False,
        )
        for doc_id, text in ROWS
    )


def test_only_distinct_cache_misses_are_encoded_and_appended(spark, tmp_path):
    vocabulary = Vocabulary.read(BYTES)

    def count_with_cache(*texts, vocabulary=vocabulary):
        counts_df = count_tokens(
            make_documents(spark, enumerate(texts)), vocabulary, tmp_path
        )
        cache_size = CountCache(spark, tmp_path, vocabulary).read().count()
        return [row[2:] for row in rows_of(counts_df)], cache_size

    assert count_with_cache("one", "one", None, "") == (
        [(1, False)] * 2 + [(0, False)] * 2,
        2,
    )
    assert count_with_cache("one", "one more", "one more") == (
        [(1, True), (2, False), (2, False)],
        3,
    )
    assert count_with_cache("one more", None) == ([(2, True), (0, True)], 3)
    assert count_with_cache("one", vocabulary=Vocabulary.read(PIECES)) == (
        [(1, False)],
        1,
    )


def test_texts_equal_after_normalisation_share_a_cache_entry(spark, tmp_path):
    vocabulary = Vocabulary.read(BYTES)
    counts_df = count_tokens(
        make_documents(spark, [(1, "  one  "), (2, "one")]), vocabulary, tmp_path, trim
    )
    assert rows_of(counts_df) == [(1, 3, 1, False), (2, 3, 1, False)]
    assert CountCache(spark, tmp_path, vocabulary).read().count() == 1


def test_cache_ignores_uncommitted_append(spark, tmp_path):
    vocabulary = Vocabulary.read(BYTES)
    staging_dir = tmp_path / vocabulary.digest / "_draft-stopped"
    staging_dir.mkdir(parents=True)
    # Deliberately not valid Parquet.
    (staging_dir / "part-0.parquet").write_text("cut off")
    assert CountCache(spark, tmp_path, vocabulary).read().count() == 0


def test_handles_empty_input_and_rejects_unknown_vocabulary_file(spark, tmp_path):
    assert (
        rows_of(
            count_tokens(make_documents(spark, []), Vocabulary.read(BYTES), tmp_path)
        )
        == []
    )
    with pytest.raises(ValueError, match="none of"):
        Vocabulary.read("README.md")
