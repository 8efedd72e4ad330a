"""Toxicity scoring with a sparse linear model trained on labelled documents."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    xxhash64,
)

from listenhouse import scratch
from listenhouse.llm.documents import in_steps
from listenhouse.llm.ftrl import BIAS, FtrlConfig, LinearModel

MAX_EXAMPLES = 40_000
MAX_WEIGHTS = 1 << 18
# Target size of the text held in memory for one training shard.
SHARD_BYTES = 8 << 20
# Fallback bias when there is no training data. It scores every text as non-toxic.
UNTRAINED_BIAS = -5.0


@in_steps
def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    learner: FtrlConfig = FtrlConfig(),
    most_examples: int = MAX_EXAMPLES,
    most_weights: int = MAX_WEIGHTS,
    shard_bytes: int = SHARD_BYTES,
) -> LinearModel:
    """Train a model on `labels` (`doc_id`, `toxic` as 0 or 1) using only the full texts of `docs`.

    Up to `most_examples` labelled ids are sampled by hash. Their texts are sharded, one model is
    trained per shard in parallel, and the weights are averaged. The `most_weights` weights of
    largest magnitude are kept, though L1 regularization usually leaves far fewer.

    Null ids and labels are skipped. An id with multiple labels is toxic if any label is, and an id
    with multiple texts uses the lexicographically smallest. Null text is treated as empty, and
    other columns are ignored. With no training data, the model scores every text as non-toxic.
    """
    sampled_labels = (
        labels.select("doc_id", "toxic")
        .dropna()
        .groupBy("doc_id")
        .agg(F.max(col("toxic").cast("int")).alias("toxic"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(most_examples)
    )
    examples = (
        docs.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "toxic")
        .agg(F.min("text").alias("text"))
        .select(xxhash64("doc_id", lit(1)).alias("turn"), "toxic", "text")
    )

    def fit_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("turn")
        model = learner.fit(shard["text"], shard["toxic"].to_numpy())
        weights = model.weights * len(shard)
        return pa.table({"feature": model.features.view(np.int64), "weight": weights})

    with scratch.temporary(examples, "examples") as examples:
        num_examples, total_bytes = examples.agg(
            count("*"), F.sum(octet_length("text"))
        ).first()
        num_shards = max(math.ceil((total_bytes or 0) / shard_bytes), 1)
        # Sum as decimals so the result does not depend on aggregation order.
        weight_sum = F.sum(col("weight").cast("decimal(28, 9)")).cast("double")
        averaged_weights = (
            examples.withColumn("shard", pmod("turn", lit(num_shards)))
            .groupBy("shard")
            .applyInArrow(fit_shard, "feature bigint, weight double")
            .groupBy("feature")
            .agg((weight_sum / num_examples).alias("weight"))
            .orderBy(col("feature") != BIAS, -F.abs("weight"), "feature")
            .limit(most_weights)
            .toArrow()
        )
    if not averaged_weights:
        return LinearModel(np.array([BIAS], np.uint64), np.array([UNTRAINED_BIAS]))
    features = averaged_weights["feature"].to_numpy().view(np.uint64)
    return LinearModel(
        np.sort(features), averaged_weights["weight"].to_numpy()[features.argsort()]
    )


def toxicity_score(
    spark: SparkSession, model: LinearModel, text: Column | str = "text"
) -> Column:
    """Return the probability, from 0 to 1, that the text is toxic.

    The score depends only on the text, which is never truncated. Null or empty text is scored
    using only the bias term.
    """
    broadcast_model = spark.sparkContext.broadcast((model.features, model.weights))

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(LinearModel(*broadcast_model.value).probabilities(texts))

    return score(make_valid_utf8(text))


def drop_toxic(docs: DataFrame, model: LinearModel, threshold: float) -> DataFrame:
    """Keep rows with `toxicity_score` below `threshold`, preserving duplicates and all columns."""
    return docs.filter(toxicity_score(docs.sparkSession, model) < threshold)
