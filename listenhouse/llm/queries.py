"""Queries that run the corpus operators with production settings on a dataset's full tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_min,
    coalesce,
    col,
    concat_ws,
    crc32,
    get,
    inline,
    isnull,
    lit,
    sha2,
    size,
    struct,
    transform,
)

from listenhouse import scratch
from listenhouse.llm import captures, secret_scan, toxicity, warc
from listenhouse.llm.decontamination import flag_contaminated
from listenhouse.llm.embedding_links import link_embeddings
from listenhouse.llm.ftrl import LinearModel
from listenhouse.llm.mixing import CorpusMixer
from listenhouse.llm.near_duplicates import near_duplicate_classes
from listenhouse.llm.repeats import remove_repeats
from listenhouse.llm.token_counts import Vocabulary, count_tokens
from listenhouse.llm.url_filter import ALLOW, BLOCK, classify_urls
from listenhouse.operators.sequences import aggregate_preceding_rows

# Weights are assigned to sources round-robin. The budget is a multiple of the corpus word count.
SOURCE_WEIGHTS = (5, 2, 1)
MIX_BUDGET = 1.5
MAX_COPIES = 2
VOCABULARY = "byte_bpe_50k.json"
CONTEXT_TOKENS = 512
URL_RULES = (
    ("net", "/", BLOCK),
    ("example.net", "/en/", ALLOW),
    ("example.com", "/de/", BLOCK),
    ("org", "/fr/", ALLOW),
)
TOXICITY_THRESHOLD = 0.3
FOLDS, HELD_OUT_FOLD = 4, 2


def flag_benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that contain benchmark items, either verbatim or with substituted values."""
    return flag_contaminated(
        table(spark, folder, "documents"), table(spark, folder, "benchmark")
    )


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Return the sampling plan, with each document's source target and sampled word count."""
    mixer = CorpusMixer(table(spark, folder, "documents"))
    sampled_words = (col("copies") * col("size")).alias("taken")
    return mixer.plan(standard_targets(mixer)).select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def link_similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's degree and connected component at a cosine threshold of 0.9."""
    return link_embeddings(table(spark, folder, "embeddings"), cosine=0.9)


def count_document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Count the bytes and tokens in each document, starting with an empty cache."""
    cache_dir = scratch.new_folder(spark, "token-cache")
    counts = count_tokens(
        table(spark, folder, "documents"), Vocabulary.read(VOCABULARY), cache_dir
    )
    over_limit = (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit")
    return counts.select("doc_id", "n_bytes", "n_tokens", over_limit)


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write pages to WARC archives and read them back, returning one row per page."""
    archive_dir = scratch.new_folder(spark, "warc")
    warc.write_archives(table(spark, folder, "pages"), archive_dir)
    assembled = captures.assemble_captures(
        warc.read_records(spark, archive_dir, payloads=False)
    )

    def extract_page_id(metadata_col: str) -> Column:
        return get(metadata_col, 0)["fields"]["page-id"].cast("bigint")

    payload_record = coalesce("original.response", "response")
    return captures.resolve_revisits(assembled).select(
        extract_page_id("metadata").alias("page_id"),
        payload_record["payload_bytes"].alias("payload_bytes"),
        payload_record["payload_digest"].alias("payload_digest"),
        "response.record_type",
        extract_page_id("original.metadata").alias("refers_to"),
        "response.target_uri",
        get("requests", 0)["first_line"].alias("request"),
    )


def scan_document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's secret spans, plus counts and a digest of fixed-pattern matches."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        spans = transform(secrets, lambda s: concat_ws(":", s.kind, s.start, s.end))
        return array_join(spans, ",")

    fixed_patterns = secret_scan.FIXED_PATTERNS
    return secret_scan.find_secrets(table(spark, folder, "documents")).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in fixed_patterns
        ),
        sha2(format_spans(filter_by_kind(*fixed_patterns)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
        array_min("secrets.bits").alias("weakest_bits"),
    )


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate documents using five-word shingles and a 0.8 similarity threshold."""
    return near_duplicate_classes(table(spark, folder, "documents"))


def judge_page_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each page by its longest match in `URL_RULES`. Unmatched pages are allowed."""
    rules = array(*(struct(*map(lit, rule)) for rule in URL_RULES))
    rules = (
        spark.range(1, numPartitions=1)
        .select(inline(rules))
        .toDF("host", "path", "verdict")
    )
    return classify_urls(table(spark, folder, "pages"), rules)


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity and flag whether it was held out from training."""
    score = toxicity.toxicity_score(spark, train_toxicity_model(spark, folder))
    return (
        table(spark, folder, "documents")
        .select("doc_id", _is_held_out().alias("held_out"), score.alias("score"))
        .withColumn("predicted", (col("score") >= TOXICITY_THRESHOLD).cast("int"))
    )


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove all repeated 200-byte substrings and return removal statistics per document."""
    removed_bytes = aggregate(
        "spans", lit(0), lambda acc, span: acc + span.end - span.start
    )
    return remove_repeats(table(spark, folder, "documents"), length=200).select(
        "doc_id",
        "n_bytes",
        removed_bytes.cast("bigint").alias("n_removed"),
        size("spans").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


QUERIES = (
    flag_benchmark_leaks,
    mix_sources,
    link_similar_embeddings,
    count_document_tokens,
    archive_pages,
    scan_document_secrets,
    group_near_duplicates,
    judge_page_urls,
    score_toxicity,
    remove_repeated_passages,
)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def train_toxicity_model(spark: SparkSession, folder: str) -> LinearModel:
    """Train a toxicity model on the dataset's labelled documents, excluding the held-out fold."""
    labels = table(spark, folder, "labels").filter(~_is_held_out())
    return toxicity.fit_toxicity(table(spark, folder, "documents"), labels)


def standard_targets(mixer: CorpusMixer) -> DataFrame:
    """Compute targets, cycling `SOURCE_WEIGHTS` over sources in code point order (nulls last)."""
    nulls_last = isnull("source")
    sources = aggregate_preceding_rows(
        mixer.sources(), [], nulls_last, ["source"], "sum", lit(1), "turn"
    )
    weight = lit(list(SOURCE_WEIGHTS))[(col("turn") % len(SOURCE_WEIGHTS)).cast("int")]
    weights = sources.select("source", weight.alias("weight"))
    return mixer.targets(weights, MIX_BUDGET, MAX_COPIES)


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string")) % FOLDS).eqNullSafe(HELD_OUT_FOLD)
