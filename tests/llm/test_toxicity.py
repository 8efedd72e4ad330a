import random

import numpy as np
import pyarrow as pa
import pytest

from listenhouse.llm import toxicity
from listenhouse.llm.ftrl import FtrlConfig
from tests.builders import make_df
from tests.compare import rows_of
from tests.llm.corpus import (
    make_documents,
    random_text,
    with_conflicting_columns,
    random_words,
)

# Synthetic insults. "snarg" and "blit" are only toxic together, in that order, within three words.
INSULTS = ["grubwort", "zankle", "snarg blit", "snarg {} blit"]


def generate_labelled_rows(start_id, count):
    for doc_id in range(start_id, start_id + count):
        rng = random.Random(doc_id)
        words = ["blit", *random_words(doc_id, rng.randint(10, 120)), "snarg"]
        if is_toxic := doc_id % 5 == 0:
            words.insert(rng.randint(1, 9), rng.choice(INSULTS).format(words[3]))
        yield doc_id, " ".join(words), int(is_toxic)


def fit(spark, examples, partitions=3, **options):
    labels = make_df(
        spark, "doc_id bigint, toxic int", [(row[0], row[2]) for row in examples]
    )
    docs = make_documents(spark, [row[:2] for row in examples], partitions)
    return toxicity.fit_toxicity(docs, with_conflicting_columns(labels), **options)


@pytest.fixture(scope="module")
def model(spark):
    edge_cases = [
        (5000, None, 0),
        (5001, "", 0),
        (5002, "zankle", None),
        (None, "kalo", 1),
    ]
    return fit(
        spark,
        [*generate_labelled_rows(0, 1500), *generate_labelled_rows(0, 3), *edge_cases],
        shard_bytes=400_000,
    )


def test_sparse_model_classifies_unseen_texts(model):
    _, texts, labels = zip(*generate_labelled_rows(2000, 500))
    assert ((model.probabilities(pa.array(texts)) >= 0.3) == labels).mean() >= 0.99
    assert len(model.weights) < 200


def test_stronger_l1_penalty_increases_sparsity():
    _, texts, labels = zip(*generate_labelled_rows(0, 400))
    models = (
        FtrlConfig(l1=l1).fit(pa.chunked_array([texts]), np.array(labels))
        for l1 in (0, 0.3, 3)
    )
    dense_size, medium_size, sparse_size = (len(model.weights) for model in models)
    assert dense_size > 10 * medium_size > 10 * sparse_size


def test_scores_edge_case_rows_and_preserves_non_toxic_rows(spark, model):
    rows = [
        (1, None),
        (2, ""),
        *[(3, "kalo")] * 2,
        (None, "mimi"),
        (4, random_text(1, 30_000)),
    ]
    docs = make_documents(
        spark, [*rows, (5, f"{random_text(1, 30_000)} Zankle!"), (None, "grubwort")]
    )
    scores = dict(
        docs.select("doc_id", toxicity.toxicity_score(spark, model)).collect()
    )
    non_toxic_df = toxicity.drop_toxic(docs, model, 0.3)
    assert 0 < scores[1] == scores[2] < 0.3 < scores[5] <= 1
    assert non_toxic_df.dtypes == docs.dtypes
    assert rows_of(non_toxic_df.select("doc_id")) == [
        (None,),
        (1,),
        (2,),
        (3,),
        (3,),
        (4,),
    ]


def test_model_is_bounded_and_independent_of_partitioning(spark):
    examples = list(generate_labelled_rows(0, 300))
    limits = {"most_examples": 200, "most_weights": 4}
    model_a = fit(spark, examples, 1, **limits)
    model_b = fit(spark, examples[::-1], 5, **limits)
    assert len(model_a.features) == 4
    assert (model_a.features == model_b.features).all() and (
        model_a.weights == model_b.weights
    ).all()


def test_model_without_labels_predicts_non_toxic(spark):
    untrained = fit(spark, [])
    assert untrained.probabilities(pa.array(["zankle", None])).max() < 0.01
    assert toxicity.drop_toxic(make_documents(spark, []), untrained, 0.3).count() == 0
