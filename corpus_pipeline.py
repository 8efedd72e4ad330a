"""Build a training mix from raw documents in five stages, each consuming the previous output.

Each stage takes a Spark session, the documents and the dataset folder, which contains the
`documents`, `labels` and `benchmark` tables. Stages preserve the input columns, including extra
columns with any name. Text is never truncated, and null text is treated as empty. Null ids and
sources are treated as ordinary values. Duplicate rows are handled identically, except that
deduplication keeps only one. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when

from listenhouse import scratch
from listenhouse.llm import (
    decontamination,
    near_duplicates,
    queries,
    secret_scan,
    toxicity,
)
from listenhouse.llm.mixing import CorpusMixer


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a model trained on the dataset's labels."""
    return toxicity.drop_toxic(
        docs, queries.train_toxicity_model(spark, sf_dir), queries.TOXICITY_THRESHOLD
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping one row with the lowest id from each group."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the dataset's benchmark."""
    return decontamination.drop_contaminated(
        docs, queries.table(spark, sf_dir, "benchmark")
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder and recompute `n_chars` where the text changed."""
    scanned = docs.select(
        struct("*").alias("row"), secret_scan.redacted("text").alias("clean")
    )
    row, redacted_text = col("row"), col("clean")
    if "n_chars" in docs.columns:
        n_chars = when(redacted_text != row["text"], length(redacted_text)).otherwise(
            row["n_chars"]
        )
        row = row.withField("n_chars", n_chars)
    return scanned.select(row.withField("text", redacted_text).alias("row")).select(
        "row.*"
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero to two times so every source meets its target share of words."""
    mixer = CorpusMixer(docs)
    return mixer.draw(queries.standard_targets(mixer))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secrets", redact_secrets),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the training mix from the dataset's documents, materializing each stage's output."""
    docs = queries.table(spark, sf_dir, "documents")
    with scratch.shuffles_freed(spark):
        for name, stage in STAGES:
            docs = scratch.materialize(stage(spark, docs, sf_dir), name)
    return docs
