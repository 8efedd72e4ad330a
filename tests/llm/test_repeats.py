import random
from collections import Counter
from itertools import groupby

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from listenhouse.llm.repeats import remove_repeats
from listenhouse.llm.suffix_array import suffix_array
from tests.llm.corpus import make_documents, random_text

REPETITIVE_BYTES = st.builds(
    lambda unit, repeats: bytes(unit) * repeats,
    st.lists(st.sampled_from(b"\0 ab\xff"), max_size=10),
    st.integers(1, 5),
)


def naive_suffix_array(texts):
    suffixes, offset = [], 0
    for text in texts:
        suffixes += [(text[start:], offset + start) for start in range(len(text))]
        offset += len(text) + 1
    return [position for _, position in sorted(suffixes)]


def brute_force_remove_repeats(rows, length):
    texts = [(text or "").encode() for _, text in rows]
    starts_by_doc = [range(len(text) - length + 1) for text in texts]
    window_counts = Counter(
        text[i : i + length]
        for text, starts in zip(texts, starts_by_doc)
        for i in starts
    )
    for (doc_id, _), text, starts in zip(rows, texts, starts_by_doc):
        removal_mask = bytearray(len(text))
        for i in starts:
            if window_counts[text[i : i + length]] > 1:
                removal_mask[i : i + length] = b"\1" * length
        removed_spans = [
            list(run)
            for is_removed, run in groupby(range(len(text)), removal_mask.__getitem__)
            if is_removed
        ]
        retained = bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )
        yield doc_id, len(text), tuple(
            (span[0], span[-1] + 1) for span in removed_spans
        ), retained


def assert_matches_brute_force(spark, rows, length, **options):
    actual = remove_repeats(make_documents(spark, rows), length, **options).collect()
    actual = [
        (*row[:2], tuple(map(tuple, row.spans)), bytes(row.kept)) for row in actual
    ]
    assert Counter(actual) == Counter(brute_force_remove_repeats(rows, length))


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(REPETITIVE_BYTES, max_size=5))
def test_suffix_array_matches_naive_sort(texts):
    assert suffix_array(texts).tolist() == naive_suffix_array(texts)


def test_suffix_array_matches_naive_sort_for_many_similar_texts():
    fibonacci = [b"b", b"a"]
    while len(fibonacci[-1]) < 600:
        fibonacci.append(fibonacci[-1] + fibonacci[-2])
    texts = [
        (random_text(n % 9, 20) + random_text(n, 5)).encode() for n in range(150)
    ] + fibonacci
    assert suffix_array(texts).tolist() == naive_suffix_array(texts)


def test_repeat_removal_is_byte_exact_on_edge_case_rows(spark, either_size):
    passage = random_text(1, 70)
    boundary_text = "".join(random.Random(0).choices("abcdef", k=399))
    rows = [
        (1, f"{random_text(2, 50)} {passage} {random_text(3, 50)}"),
        (2, f"{passage}!{random_text(4, 80)}"),
        (3, f"{random_text(5, 45)} - {random_text(6, 30)} + {random_text(5, 45)}"),
        (4, f"<{boundary_text[:200]}>"),
        (5, boundary_text[:200]),
        (6, f"({boundary_text[200:]})"),
        (7, f"[{boundary_text[200:]}]"),
        (8, "x" * 200),
        (9, "y" * 201),
        (10, f"{random_text(7, 40)} {'ab ' * 900} {random_text(8, 40)}"),
        (11, None),
        (12, ""),
        (13, f"{random_text(9, 40_000)} {passage}"),
        (14, f"é{random_text(10, 60)}é"),
        (15, f"©{random_text(10, 60)}è"),
        *[(16, random_text(11, 60))] * 2,
        (16, random_text(12, 60)),
        (None, random_text(13, 60)),
        (None, passage),
    ]
    assert_matches_brute_force(spark, rows, 200)


def test_repeats_do_not_cross_document_boundaries(spark):
    text = "".join(random.Random(1).choices("abcdef", k=300))
    assert_matches_brute_force(
        spark, [(1, text[:150]), (2, text[150:]), (3, text)], 200
    )


@pytest.mark.parametrize("length", [1, 11, 17])
def test_short_windows_over_binary_alphabet(spark, length):
    rng = random.Random(length)
    rows = [(n, "".join(rng.choices("ab", k=rng.randrange(60)))) for n in range(40)]
    assert_matches_brute_force(spark, rows, length, shard_bytes=500)


def test_removes_frequent_passage_across_small_shards(spark, as_if_large):
    rows = [
        (
            n,
            f"{random_text(n, 25)} {random_text(-1, 45)} {random_text(n // 2 + 500, 25)}",
        )
        for n in range(2, 90)
    ]
    assert_matches_brute_force(spark, rows, 200, shard_bytes=4000)


def test_handles_empty_input_and_input_without_repeats(spark):
    assert_matches_brute_force(spark, [], 200)
    assert_matches_brute_force(spark, [(1, random_text(1, 100)), (2, None)], 200)
