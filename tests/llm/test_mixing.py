import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from listenhouse.llm.mixing import CorpusMixer, pivotal_sample
from tests.builders import make_df
from tests.compare import rows_of
from tests.llm.corpus import make_documents, random_text

WEIGHTS = [("hot", 1.0), ("small", 5.0), ("mid", 1.0), (None, 0.25), ("unwanted", 0.0)]


def corpus():
    rng = random.Random(0)
    sources = (
        ["hot"] * 400
        + ["mid"] * 150
        + ["small"] * 10
        + [None] * 90
        + ["unwanted", "unnamed"]
    )
    rows = [
        (n, random_text(n, rng.randint(1, 60)), "en", source)
        for n, source in enumerate(sources)
    ]
    edge_cases = [
        (700, None),
        (701, " \t\n"),
        (702, "a\u00a0b c"),
        (None, "x y"),
        *[(703, "x y z")] * 2,
    ]
    return rows + [(*row, None, "hot") for row in edge_cases]


def plan_mix(spark, rows, num_partitions=3, **options):
    mixer = CorpusMixer(make_documents(spark, rows, num_partitions))
    targets = mixer.targets(
        make_df(spark, "source string, weight double", WEIGHTS), 0.8, 2
    )
    return mixer, targets, mixer.plan(targets, **options)


def test_pivotal_sample_preserves_total_and_expected_values():
    sizes = [5, 90, 17, 0, 40, 1]
    rng = np.random.default_rng(0)
    masses = [
        size * probability
        for size, probability in zip(sizes, [0.2, 0.35, 0.9, 0.5, 0.5, 0.6])
    ]
    samples = np.array(
        [pivotal_sample(masses, sizes, rng.random(6)) for _ in range(20_000)]
    )
    assert samples.sum(axis=1) == pytest.approx(sum(masses))
    assert ((samples > 0) & (samples < sizes)).sum(axis=1).max() == 1
    assert (abs(samples.mean(axis=0) - masses) <= 0.015 * np.array(sizes)).all()


def test_each_source_is_within_half_a_document_of_target_size(spark, either_size):
    rows = corpus()
    by_source = defaultdict(list)
    for row in plan_mix(spark, rows, fan_in=8)[2].collect():
        by_source[row.source].append(row)
    sizes = {
        source: source_rows[0].source_size for source, source_rows in by_source.items()
    }
    size_per_weight = (0.8 * sum(sizes.values()) - 2 * sizes["small"]) / 2.25
    expected = {
        "small": 2 * sizes["small"],
        "hot": size_per_weight,
        "mid": size_per_weight,
        None: size_per_weight / 4,
    }

    assert sum(map(len, by_source.values())) == len(rows)
    assert {r.doc_id: r.size for r in by_source["hot"]}.items() >= {
        700: 0,
        701: 0,
        702: 2,
    }.items()
    for source, source_rows in by_source.items():
        target = expected.get(source, 0)
        assert source_rows[0].target == pytest.approx(target)
        assert sum(row.size for row in source_rows) == sizes[source]
        assert abs(sum(row.size * row.copies for row in source_rows) - target) <= 30
        assert all(abs(row.copies - target / sizes[source]) < 1 for row in source_rows)


def test_plan_depends_on_seed_but_not_partitioning(spark):
    rows = corpus()
    baseline = rows_of(plan_mix(spark, rows, 1)[2])
    assert rows_of(plan_mix(spark, rows[::-1], 7)[2]) == baseline
    assert rows_of(plan_mix(spark, rows, seed=1)[2]) != baseline


def test_sample_preserves_schema_and_matches_planned_copy_counts(spark):
    rows = [*corpus(), (800, random_text(800, 30_000), "en", "hot")]
    mixer, targets, plan = plan_mix(spark, rows)
    sampled_docs = mixer.draw(targets)
    assert sampled_docs.dtypes == make_documents(spark, []).dtypes
    assert Counter(
        row.doc_id for row in sampled_docs.select("doc_id").collect()
    ) == Counter(row.doc_id for row in plan.collect() for _ in range(row.copies))


@pytest.mark.parametrize("rows", [[], [(1, None, "en", "hot")]])
def test_handles_corpus_with_no_words(spark, rows):
    assert rows_of(plan_mix(spark, rows)[2]) == [(1, "hot", 0, 0, 0.0, 0)][: len(rows)]
