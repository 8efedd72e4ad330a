import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from listenhouse.llm import bagminhash, near_duplicates
from listenhouse.llm.arrays import TokenizedTexts, mix64
from listenhouse.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_classes,
)
from tests.llm.corpus import (
    make_documents,
    find_connected_components,
    random_text,
    random_words,
)


def shingles(text):
    tokens = re.findall(r"[^\W_]+", (text or "").lower())
    if not tokens:
        return Counter([text or ""])
    return Counter(tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, 1)))


def jaccard(left, right):
    return (left & right).total() / (left | right).total()


def brute_force_clusters(rows):
    bags = [shingles(text) for _, text in rows]
    pairs = combinations(range(len(rows)), 2)
    components = find_connected_components(
        range(len(rows)), (p for p in pairs if jaccard(bags[p[0]], bags[p[1]]) >= 0.8)
    )
    for i, (doc_id, _) in enumerate(rows):
        min_doc_id = min(
            (rows[n][0] for n in components[i] if rows[n][0] is not None), default=None
        )
        yield doc_id, min_doc_id, len(components[i]), doc_id == min_doc_id


def assert_matches_brute_force(spark, rows, config=SimilarityConfig()):
    actual = near_duplicate_classes(make_documents(spark, rows), config).collect()
    assert Counter(map(tuple, actual)) == Counter(brute_force_clusters(rows))


def apply_random_edits(words, seed, num_edits):
    edited = list(words)
    for position in random.Random(seed).sample(range(len(words)), num_edits):
        edited[position] = f"edit{seed}x{position}"
    return edited


def make_hashed_multiset(weights):
    return np.sort(
        mix64(np.arange(1, len(weights) + 1, dtype=np.uint64)).repeat(weights)
    )


def test_tokenization_ignores_case_and_punctuation_in_any_script():
    tokenized = TokenizedTexts(
        ["«Éclair»—ΩΜΕΓΑ, 42!", "", "éclair ωμεγα 42 हिन्दी", "…"]
    )
    assert tokenized.per_text.tolist() == [3, 0, 4, 0]
    assert tokenized.hashes()[:3].tolist() == tokenized.hashes()[3:6].tolist()
    assert len(set(tokenized.hashes().tolist())) == 4


@pytest.mark.parametrize(
    "one, other",
    [
        ([1] * 90 + [0] * 10, [0] * 10 + [1] * 90),
        ([1, 2, 3, 5, 9, 0], [2, 2, 7, 1, 6, 3]),
        ([3000, 1], [700, 40]),
        ([5], [7]),
    ],
)
def test_signature_match_rate_approximates_weighted_jaccard(one, other):
    num_hashes = 8192
    expected = np.minimum(one, other).sum() / np.maximum(one, other).sum()
    signatures = bagminhash.compute_signatures(
        [make_hashed_multiset(one), make_hashed_multiset(other)], num_hashes
    )
    assert (signatures[0] == signatures[1]).mean() == pytest.approx(
        expected, abs=4 * 0.5 / num_hashes**0.5
    )
    assert (
        bagminhash.compare_bags(make_hashed_multiset(one), make_hashed_multiset(other))[
            0
        ]
        == expected
    )


def test_signature_is_independent_of_other_bags_in_batch():
    bags = list(
        bagminhash.shingle_bags(pa.array([random_text(n, 3 * n) for n in range(60)]), 5)
    )
    batch_signatures = bagminhash.compute_signatures(bags, 160)
    assert all(
        (bagminhash.compute_signatures([bag], 160) == signature).all()
        for bag, signature in zip(bags, batch_signatures)
    )


def test_block_similarities_are_exact():
    texts = [
        " ".join(apply_random_edits(random_words(n % 3, 700) * 2, n, n))
        for n in range(40)
    ]
    bags = list(bagminhash.shingle_bags(pa.array(texts), 5))
    shingle_counts = list(map(shingles, texts))
    expected = [
        [jaccard(left, right) for right in shingle_counts]
        for left in shingle_counts[:25]
    ]
    assert [
        row.tolist() for row in bagminhash.pairwise_similarities(bags[:25], bags)
    ] == expected


def test_clusters_match_brute_force_on_edge_cases(spark, either_size):
    base_words = random_words(1, 104)
    repeated_passage = random_text(2, 30) + " "
    long_doc_words = random_words(3, 30_000)
    texts = [
        " ".join(base_words),
        ", ".join(base_words).upper().replace("SS", "ß"),
        " ".join(base_words[:84]),
        " ".join(random_words(4, 104)),
        " ".join(random_words(4, 104)[:83]),
        *(repeated_passage * repeats for repeats in (2, 9, 10)),
        " ".join(long_doc_words),
        " ".join(apply_random_edits(long_doc_words, 1, 200)),
        *(None, "", "***", "***", "###", "two words", "Two words!", "three words here"),
    ]
    rows = [
        *enumerate(texts),
        *[(50, random_text(5, 40))] * 2,
        (None, random_text(5, 40)),
        (None, random_text(6, 9)),
    ]
    assert_matches_brute_force(spark, rows)


def test_large_group_near_threshold_loses_no_links(spark, as_if_large):
    base_words, texts = random_words(1, 150), []
    for i in range(90):
        texts.append(apply_random_edits(base_words, i, i % 6))
        texts.append(apply_random_edits(texts[-1], 1000 + i, i % 5))
    for i in range(30):
        texts.append(apply_random_edits(texts[-1], 2000 + i, 2))
    random.Random(0).shuffle(texts)
    assert_matches_brute_force(
        spark,
        list(enumerate(map(" ".join, texts))),
        SimilarityConfig(block_shingles=10_000),
    )


def test_avoids_all_pairs_comparison_for_large_groups_of_template_variants(
    spark, monkeypatch
):
    row_counts = []
    original_compare_cells = near_duplicates._compare_cells

    def spy_compare_cells(cells, *args):
        row_counts.append(cells.count())
        return original_compare_cells(cells, *args)

    monkeypatch.setattr(near_duplicates, "_compare_cells", spy_compare_cells)
    variant_a, variant_b, variant_c = (
        random_words(0, 300) + random_words(suffix_seed, 90)
        for suffix_seed in (1, 2, 3)
    )
    texts = [
        apply_random_edits((variant_a, variant_b, variant_c)[n % 3], n, 1)
        for n in range(360)
    ]
    # Intermediate texts link variants A and B transitively, so their clusters must merge.
    texts += [
        variant_b[:split_index] + variant_a[split_index:]
        for split_index in (320, 345, 370)
    ]
    assert_matches_brute_force(
        spark,
        list(enumerate(map(" ".join, texts))),
        SimilarityConfig(block_shingles=2048),
    )
    num_blocks = len(texts) / 4
    assert row_counts[0] < len(texts) * num_blocks / 10


def test_keeps_one_complete_row_per_cluster(spark):
    rows = [
        (3, random_text(1, 80), "de"),
        *[(2, random_text(1, 81), "en")] * 2,
        (None, random_text(2, 9)),
        (7, None),
    ]
    docs = make_documents(spark, rows)
    deduplicated_docs = drop_near_duplicates(docs)
    assert deduplicated_docs.dtypes == docs.dtypes
    assert Counter(
        deduplicated_docs.select("doc_id", "lang", "bag").collect()
    ) == Counter([(2, "en", "bag"), (None, None, "bag"), (7, None, "bag")])


def test_handles_empty_input(spark):
    assert_matches_brute_force(spark, [])
