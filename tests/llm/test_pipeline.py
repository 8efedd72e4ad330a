from collections import Counter

import pytest

import corpus_pipeline
from listenhouse.llm.queries import table
from tests.compare import rows_of
from tests.llm.corpus import (
    INSULT,
    QUESTION,
    SECRET,
    make_documents,
    random_text,
    write_corpus,
)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("corpus"))


def test_each_stage_applies_and_preserves_clean_edge_case_rows(spark, folder, tmp_path):
    rows = [
        (1, random_text(1, 200), "en", "a", 7),
        (2, f"{random_text(2, 50)} {INSULT}", "en", "a"),
        (3, random_text(1, 198), "en", "b"),
        (4, f"{random_text(4, 50)} {QUESTION}", "en", "b"),
        (5, f"so token={SECRET} it", "en", "a", 7),
        *[(6, random_text(6, 30_000), "en", "b")] * 2,
        (7, None, None, None),
        (8, "", None, None),
        (None, random_text(9, 40), None, None),
    ]
    docs = make_documents(spark, rows)
    rows_by_stage = {}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, folder).write.parquet(f"{tmp_path}/{name}")
        assert spark.read.parquet(f"{tmp_path}/{name}").dtypes == docs.dtypes
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        rows_by_stage[name] = rows_of(docs.select("doc_id", "text", "n_chars"))

    ids = {
        name: [row[0] for row in stage_rows]
        for name, stage_rows in rows_by_stage.items()
    }
    assert ids["toxicity"] == [None, 1, 3, 4, 5, 6, 6, 7, 8]
    assert ids["near_duplicates"] == [None, 1, 4, 5, 6, 7]
    assert ids["decontamination"] == ids["secrets"] == [None, 1, 5, 6, 7]
    assert set(rows_by_stage["secrets"]) - set(rows_by_stage["decontamination"]) == {
        (5, "so token=[SECRET] it", 20)
    }
    assert set(rows_by_stage["mixing"]) <= set(rows_by_stage["secrets"])
    assert Counter(ids["mixing"]).items() >= {None: 2, 1: 2, 5: 2}.items()


def test_pipeline_runs_end_to_end_on_corpus_and_empty_tables(spark, folder, tmp_path):
    mixed_df = corpus_pipeline.run(spark, folder)
    text_counts = Counter(text or "" for (text,) in rows_of(mixed_df.select("text")))
    assert mixed_df.dtypes == table(spark, folder, "documents").dtypes
    assert len(text_counts) > 100 and max(text_counts.values()) == 2
    assert not any(
        banned in text for text in text_counts for banned in (INSULT, QUESTION, SECRET)
    )
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, empty=True)).isEmpty()
