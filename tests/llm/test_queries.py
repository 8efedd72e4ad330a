"""Test the corpus queries on full datasets against SQL or Python reference implementations."""

import base64
import hashlib
import re
import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest

from listenhouse.definitions import list_statements, read_statement_text
from listenhouse.llm import queries
from listenhouse.llm.__main__ import main
from tests.compare import assert_tables_equal, rows_of, run_duckdb_sql
from tests.llm import test_repeats, test_token_counts
from tests.llm.corpus import write_corpus

ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
FIXED_SECRETS = (
    ("assign", ASSIGNMENT_PATTERN, 2, 6),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
)


@pytest.fixture(scope="module", params=["sample", "odd"])
def folder(spark, request, tmp_path_factory):
    if request.param == "sample":
        return request.getfixturevalue("sample")
    return write_corpus(tmp_path_factory.mktemp("odd"))


def read(folder, name, *columns):
    table = pq.read_table(f"{folder}/{name}.parquet", columns=list(columns)).sort_by(
        columns[0]
    )
    return [tuple(row.values()) for row in table.to_pylist()]


@pytest.mark.parametrize("name", list_statements("listenhouse.llm"))
def test_query_matches_reference_sql(spark, folder, name):
    expected = run_duckdb_sql(folder, read_statement_text("listenhouse.llm", name))
    assert_tables_equal(getattr(queries, name)(spark, folder), expected)


def test_mix_sources_meets_per_source_targets(spark, folder):
    docs = read(folder, "documents", "doc_id", "source", "text")
    docs = [
        (doc_id, source, len((text or "").encode().split()))
        for doc_id, source, text in docs
    ]
    sizes = Counter()
    for _, source, size in docs:
        sizes[source] += size
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {
        source: (5, 2, 1)[index % 3] for index, source in enumerate(sorted_sources)
    }
    targets = dict.fromkeys(sizes, 0)
    unallocated = 1.5 * sizes.total()
    while unallocated > 1e-9:
        below_cap = [source for source in sizes if targets[source] < 2 * sizes[source]]
        for source in below_cap:
            share = unallocated * weights[source] / sum(map(weights.get, below_cap))
            targets[source] = min(targets[source] + share, 2 * sizes[source])
        unallocated = 1.5 * sizes.total() - sum(targets.values())

    actual = rows_of(queries.mix_sources(spark, folder))
    sampled_sizes = Counter()
    for row, (doc_id, source, size) in zip(actual, docs, strict=True):
        assert row[:4] == (doc_id, size, sizes[source], pytest.approx(targets[source]))
        assert row[4] in (0, size, 2 * size)
        sampled_sizes[source] += row[4]
    for source, target in targets.items():
        assert (
            abs(sampled_sizes[source] - target)
            <= max(row[2] for row in docs if row[1] == source) / 2
        )


def test_document_token_counts_match_reference(spark, folder):
    ids, texts = zip(*read(folder, "documents", "doc_id", "text"))
    texts = [text or "" for text in texts]
    counts = [
        test_token_counts.reference_token_count(queries.VOCABULARY, text)
        for text in texts
    ]
    assert rows_of(queries.count_document_tokens(spark, folder)) == [
        (doc_id, len(text.encode()), count, count > 512)
        for doc_id, text, count in zip(ids, texts, counts)
    ]


def test_archive_pages_stores_duplicate_payloads_as_revisits(spark, folder):
    expected, first_id_by_payload = [], {}
    for page_id, html in read(folder, "pages", "page_id", "html"):
        payload = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        first_id = first_id_by_payload.setdefault(payload, page_id)
        record_fields = (
            ("response", None) if first_id == page_id else ("revisit", first_id)
        )
        expected.append((page_id, len(payload), digest, *record_fields))
    assert [
        row[:5] for row in rows_of(queries.archive_pages(spark, folder))
    ] == expected


def test_secret_scan_matches_reference_regexes(spark, folder):
    actual = rows_of(queries.scan_document_secrets(spark, folder))
    for row, (doc_id, text) in zip(
        actual, read(folder, "documents", "doc_id", "text"), strict=True
    ):
        spans = sorted(
            (match.start(), rank, f"{kind}:{match.start()}:{match.end()}")
            for rank, (kind, pattern, group, min_length) in enumerate(FIXED_SECRETS)
            for match in re.finditer(pattern, text or "", re.ASCII)
            if len(match[group]) >= min_length
        )
        counts = Counter(rank for _, rank, _ in spans)
        span_labels = [span for *_, span in spans]
        digest = hashlib.sha256(",".join(span_labels).encode()).hexdigest()
        assert row[:5] == (doc_id, counts[0], counts[1], counts[2], digest)
        assert set(span_labels) <= set(row[5].split(","))


def test_remove_repeated_passages_matches_brute_force(spark, folder):
    expected = test_repeats.brute_force_remove_repeats(
        read(folder, "documents", "doc_id", "text"), 200
    )
    assert rows_of(queries.remove_repeated_passages(spark, folder)) == [
        (
            doc_id,
            size,
            size - len(retained),
            len(spans),
            hashlib.sha256(retained).hexdigest(),
        )
        for doc_id, size, spans, retained in expected
    ]


def test_flags_exactly_the_documents_with_benchmark_ngram_overlap(spark, sample):
    def extract_ngrams(text):
        words = re.findall(r"\w+", text.lower())
        return {tuple(words[start : start + 13]) for start in range(len(words) - 12)}

    benchmark_ngrams = set().union(
        *(
            extract_ngrams(text)
            for _, text in read(sample, "benchmark", "item_id", "text")
        )
    )
    docs = read(sample, "documents", "doc_id", "text")
    expected = [
        (doc_id, bool(extract_ngrams(text) & benchmark_ngrams)) for doc_id, text in docs
    ]
    assert [
        row[:2] for row in rows_of(queries.flag_benchmark_leaks(spark, sample))
    ] == expected


def test_toxicity_model_has_high_holdout_precision_and_recall(spark, large_sample):
    labels = dict(read(large_sample, "labels", "doc_id", "toxic"))
    confusion = Counter()
    for doc_id, held_out, score, predicted in rows_of(
        queries.score_toxicity(spark, large_sample)
    ):
        assert held_out == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        assert 0 <= score <= 1 and predicted == (score >= 0.3)
        confusion[labels.get(doc_id), predicted] += held_out
    assert (
        confusion[1, 1] > 9 * confusion[0, 1] and confusion[1, 1] > 6 * confusion[1, 0]
    )


def test_query_runs_from_cli(spark, sample, tmp_path):
    main(
        [
            "judge_page_urls",
            "--input",
            sample,
            "--output",
            f"{tmp_path}/verdicts.parquet",
        ]
    )
    assert read(tmp_path, "verdicts", "page_id") == read(sample, "pages", "page_id")
