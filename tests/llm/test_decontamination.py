import re

import pytest
from pyspark.sql import DataFrameWriter

from listenhouse.llm import decontamination
from tests.builders import make_df
from tests.compare import get_physical_plan, rows_of
from tests.llm.corpus import make_documents, random_text, with_conflicting_columns

# The questions are made up for these tests.
WORD_PROBLEM_TEMPLATE = (
    "{0} walks {2} {4} to the market and buys {3} apples for {1}. On the way back {0} walks "
    "{2} {4} again and eats some. How many apples does {1} get from {0}?"
)
ORIGINAL_PROBLEM = WORD_PROBLEM_TEMPLATE.format("Tom", "Anna", 3, 12, "miles")
PLAIN_QUESTION = "which of these rivers flows north through the desert and empties into a salty inland lake"
BENCHMARK_ITEMS = [
    (1, ORIGINAL_PROBLEM),
    *[(2, PLAIN_QUESTION)] * 2,
    (3, "name the largest moon there"),
    (4, "the"),
]
BENCHMARK_ITEMS += [(5, None), (6, ""), (None, random_text(99, 30))]


def make_benchmark(spark, items=BENCHMARK_ITEMS):
    return with_conflicting_columns(
        make_df(spark, "item_id bigint, text string", items)
    )


def wrap_in_random_text(seed, passage):
    return f"{random_text(seed, 30)}\n{passage} {random_text(seed + 50, 30)}"


def test_replaces_numbers_names_and_units_with_typed_placeholders(spark):
    docs = make_df(
        spark, "text string", [("Zoë pays $1,200.50 for Twelve kg of TNT; the miles",)]
    )
    assert " ".join(decontamination.tokenize_with_template(docs).first().template) == (
        "<name> pays <unit> <number> for <number> <unit> of tnt the miles"
    )


def test_flags_only_copies_and_consistent_variants(spark, either_size):
    rows = [
        (1, wrap_in_random_text(1, ORIGINAL_PROBLEM)),
        (
            2,
            wrap_in_random_text(
                2, WORD_PROBLEM_TEMPLATE.format("Ravi", "Élodie", "2.5", "forty", "km")
            ),
        ),
        (3, wrap_in_random_text(3, ORIGINAL_PROBLEM.upper().replace(".", " ;\n"))),
        (4, wrap_in_random_text(4, ORIGINAL_PROBLEM.lower())),
        (5, wrap_in_random_text(5, PLAIN_QUESTION.title())),
        (
            6,
            wrap_in_random_text(
                6, ORIGINAL_PROBLEM.replace("way back", "long way back")
            ),
        ),
        (7, "Name the largest moon there."),
        (8, f"{random_text(8, 30_000)} {PLAIN_QUESTION}"),
        *[(9, PLAIN_QUESTION)] * 2,
        (None, random_text(99, 30)),
        (20, wrap_in_random_text(20, "which of these rivers flows north through")),
        (
            21,
            wrap_in_random_text(
                21, "Tom walks 3 miles and then the apples get eaten by Anna"
            ),
        ),
        (22, None),
        (23, ""),
        (None, random_text(24, 30)),
    ]
    leaks = decontamination.find_leaks(
        make_documents(spark, rows), make_benchmark(spark)
    )
    assert rows_of(leaks.select("doc_id", "item_id", "reparameterised")) == [
        (None, None, False),
        (1, 1, False),
        (2, 1, True),
        (3, 1, False),
        (4, 1, False),
        (5, 2, False),
        (6, 1, False),
        (7, 3, False),
        (8, 2, False),
        (9, 2, False),
    ]


def test_does_not_flag_inconsistent_placeholder_values(spark):
    variant = WORD_PROBLEM_TEMPLATE.format("Ravi", "Mia", 7, 9, "km")
    texts = [
        variant,
        variant.replace("Ravi", "Omar", 1),
        variant.replace("7", "8", 1),
        variant.replace("km", "yards", 1),
        variant.replace("Mia", "Ravi"),
    ]
    flags = decontamination.flag_contaminated(
        make_documents(spark, enumerate(texts)), make_benchmark(spark)
    )
    assert rows_of(flags.select("doc_id", "contaminated", "n_reparameterised")) == [
        (0, True, 1),
        *((doc_id, False, 0) for doc_id in range(1, 5)),
    ]


def test_preserves_clean_rows_that_share_an_id_with_contaminated_rows(spark):
    docs = make_documents(
        spark,
        [
            (1, PLAIN_QUESTION),
            (1, "clean"),
            *[(2, None)] * 2,
            (None, PLAIN_QUESTION),
            (None, ""),
        ],
    )
    clean_docs = decontamination.drop_contaminated(docs, make_benchmark(spark))
    assert clean_docs.dtypes == docs.dtypes
    assert rows_of(clean_docs.select("doc_id", "text")) == [
        (None, ""),
        (1, "clean"),
        (2, None),
        (2, None),
    ]


def test_matches_very_long_item_in_full(spark):
    long_text = random_text(1, 20_000)
    leaks = decontamination.find_leaks(
        make_documents(spark, [(1, long_text)]), make_benchmark(spark, [(2, long_text)])
    )
    assert rows_of(leaks) == [(1, 2, 20_000, 20_000, False)]


def test_passage_shared_by_many_documents_and_items_is_evaluated_once(
    spark, monkeypatch
):
    candidate_counts = []
    original_leaks = decontamination._leaks

    def spy_leaks(hits, evidence):
        candidate_counts.append(hits.select("trace", "item").distinct().count())
        return original_leaks(hits, evidence)

    monkeypatch.setattr(decontamination, "_leaks", spy_leaks)
    instruction = "read the following question and then pick the best answer"
    items = [(n, f"{instruction} {random_text(1000 + n, 30)}") for n in range(100)]
    rows = [
        (n, f"{random_text(n, n)} {instruction} below {random_text(500 + n, 20)}")
        for n in range(200)
    ]
    rows.append((200, wrap_in_random_text(200, items[7][1])))
    flags = decontamination.flag_contaminated(
        make_documents(spark, rows), make_benchmark(spark, items)
    )
    assert rows_of(flags.filter("contaminated")) == [(200, True, 1, 40, 0)]
    assert candidate_counts == [2 * len(items)]


def test_plans_have_no_python_udfs_or_cross_joins(spark, monkeypatch):
    plans = []
    original_parquet = DataFrameWriter.parquet

    def spy_parquet(writer, path):
        plans.append(get_physical_plan(writer._df))
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    clean_docs = decontamination.drop_contaminated(
        make_documents(spark, [(1, PLAIN_QUESTION)]), make_benchmark(spark)
    )
    assert not re.search(
        "Python|Arrow|Cartesian|NestedLoop",
        "".join([*plans, get_physical_plan(clean_docs)]),
    )


@pytest.mark.parametrize(
    "rows, items", [([], BENCHMARK_ITEMS), ([(1, PLAIN_QUESTION)], [])]
)
def test_handles_empty_corpus_or_benchmark(spark, rows, items):
    flags = decontamination.flag_contaminated(
        make_documents(spark, rows), make_benchmark(spark, items)
    )
    assert rows_of(flags) == [(doc_id, False, 0, 0, 0) for doc_id, _ in rows]
