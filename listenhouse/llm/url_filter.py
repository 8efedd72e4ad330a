"""Apply URL allowlist and blocklist rules without joining pages to the rules table."""

import math
import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    concat,
    explode,
    greatest,
    left,
    lit,
    pmod,
    regexp_extract,
    size,
    split,
    struct,
    substring_index,
    translate,
)

from listenhouse import scratch
from listenhouse.llm.bloom_cascade import NUM_HASHES, MAX_KEYS, Cascade

ALLOW, BLOCK = "allow", "block"
RULE_SCHEMA = "struct<length: int, verdict: string, host: string, path: string>"
HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    hashes: int = NUM_HASHES,
    rules_per_pass: int = MAX_KEYS,
) -> DataFrame:
    """Return `page_id`, `host`, `path`, `rule` and `verdict` for each (`page_id`, `url`) row.

    A rule (`host`, `path`, `verdict`) matches pages on its host or any subdomain whose path starts
    with the rule's path. The longest match takes precedence, block wins ties, and `default` applies
    if nothing matches. Host matching ignores ASCII case; path matching is case-sensitive.

    Each page generates a few candidate rule keys. The candidates of all pages form the universe of
    a Bloom filter cascade, which tests exactly which of them are in the rules table. Pages are not
    shuffled, so host skew adds no cost. If there are more than `rules_per_pass` rules, they are
    applied in multiple passes to keep each cascade small enough to send to every task.

    A URL that is null or lacks `://` gets an empty host and path and matches no rule. A rule with
    a null path matches all paths, a rule without a host is skipped, and an unknown verdict raises
    `ValueError`. Duplicate rows and null ids are preserved, URLs may have any length, other
    columns are ignored, and empty input returns no rows.
    """
    rules = rules.filter(col("host") != "").select(
        _lower_ascii(col("host")).alias("host"),
        coalesce("path", lit("")).alias("path"),
        "verdict",
    )
    # Safe to collect: even large rule sets have few (label count, path length, verdict) shapes.
    num_host_labels = size(split("host", r"\."))
    shape_counts = (
        rules.groupBy(num_host_labels, F.length("path"), "verdict").count().collect()
    )
    rule_shapes = [row[:3] for row in shape_counts]
    if unknown_verdicts := {default, *(verdict for *_, verdict in rule_shapes)} - {
        ALLOW,
        BLOCK,
    }:
        raise ValueError(
            f"a verdict must be {ALLOW} or {BLOCK}, not {unknown_verdicts.pop()}"
        )

    url = coalesce("url", lit(""))
    parsed_urls = pages.select(
        "page_id",
        _lower_ascii(regexp_extract(url, HOST_AND_PATH, 1)).alias("host"),
        regexp_extract(url, HOST_AND_PATH, 2).alias("path"),
    )
    candidate_keys = array(
        *(
            _key(
                substring_index("host", ".", -num_labels),
                left("path", lit(path_length)),
                lit(verdict),
            )
            for num_labels, path_length, verdict in rule_shapes
        )
    ).cast(f"array<{RULE_SCHEMA}>")
    rule_keys = rules.select(_key(*map(col, ("host", "path", "verdict"))).alias("key"))
    num_passes = math.ceil(sum(row[3] for row in shape_counts) / rules_per_pass)

    classified = parsed_urls.withColumn("best", lit(None).cast(RULE_SCHEMA))
    for shard_id in range(num_passes):
        classified = (
            scratch.materialize(classified, "judged-urls") if shard_id else classified
        )
        classified = _apply_rule_shard(
            classified, candidate_keys, rule_keys, shard_id, num_passes, hashes
        )
    return classified.select(
        *parsed_urls.columns,
        concat("best.host", "best.path").alias("rule"),
        coalesce("best.verdict", lit(default)).alias("verdict"),
    )


def _apply_rule_shard(
    classified: DataFrame,
    candidate_keys: Column,
    rule_keys: DataFrame,
    shard_id: int,
    num_shards: int,
    hashes: int,
) -> DataFrame:
    """Update `best` with any higher-precedence candidate found in this shard of `rule_keys`."""

    def is_in_shard(key: Column) -> Column:
        return pmod(F.hash(key), lit(num_shards)) == shard_id

    candidate_keys = F.filter(candidate_keys, is_in_shard)
    universe = classified.select(explode(candidate_keys).alias("key"))
    cascade = Cascade.build(rule_keys.filter(is_in_shard(col("key"))), universe, hashes)
    best_match = array_max(F.filter(candidate_keys, cascade.holds))
    return classified.withColumn("best", greatest("best", best_match))


def _key(host: Column, path: Column, verdict: Column) -> Column:
    """Encode a rule as a sortable struct, where the greater key takes precedence."""
    length = F.length(host) + F.length(path)
    return struct(
        length.alias("length"),
        verdict.alias("verdict"),
        host.alias("host"),
        path.alias("path"),
    )


def _lower_ascii(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)
