"""Cluster near-duplicate documents by the weighted Jaccard similarity of their word shingles.

Each document becomes a *bag* (multiset) of shingles, and identical bags are processed once. Bags
whose BagMinHash signatures match in a band share an LSH *bucket*. Each pair in a bucket is already
connected, provably dissimilar or compared exactly. Four steps avoid enumerating those pairs:

1. Compare each bag with its *hub*, the most central bag that it shares a bucket with. Matches are
   marked `settled`, which resolves most duplicates with one comparison each.
2. Prune bags with too many unique shingles to reach the threshold with any other bag. This clears
   hot buckets caused by shared boilerplate.
3. Assign local hubs within each *hot group*, a large set of bags that do not match their hub, such
   as a second variant of its template. `rings` records each bag's binned similarity to previous
   hubs. Jaccard distance obeys the triangle inequality, so bags in distant bins cannot match.
4. Group bags by `GROUP_KEY` (the `party` column). Compare each bag with every group that it shares
   a bucket with, in blocks of bounded size, unless the steps above already determine the result.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    avg,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    greatest,
    isnull,
    least,
    lit,
    make_valid_utf8,
    pmod,
    sequence,
    struct,
    when,
    zeroifnull,
    zip_with,
)

from listenhouse import scratch
from listenhouse.llm import bagminhash
from listenhouse.llm.arrays import mix64, slice_by_bytes
from listenhouse.llm.documents import (
    prefiltered_join,
    document_key,
    in_steps,
    with_document_key,
    without,
)
from listenhouse.operators import bloom
from listenhouse.operators.components import connected_components, spanning_edges
from listenhouse.operators.joins import lookup_join, union_all

# Each bag counts as at least this many shingles when sizing blocks, to bound the bags per block.
MIN_SHINGLES = 512
# A hub's unmatched bags form a hot group if they fill more than this many blocks. Hub reassignment
# repeats while each iteration resolves at least `RESOLVED_FRACTION` of the reassigned bags.
HOT_GROUP_BLOCKS = 4
RESOLVED_FRACTION = 0.1
# Number of equal-width bins for similarities between 0 and 1.
DISTANCE_BINS = 32
GROUP_KEY = ("hub", "settled", "rings")


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    LSH misses a pair at the threshold with probability `(1 - threshold ** band_size) ** bands`,
    which is three in a million by default. `block_shingles` does not affect the results.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_size: int = 5
    block_shingles: int = 1 << 18


@in_steps
def near_duplicate_classes(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster near duplicates, returning `doc_id`, `class_id`, `class_size` and `kept` per row.

    A cluster is a connected component of the similarity graph. Its smallest id (nulls last) is
    the `class_id`, and that document is marked `kept`. Matching ignores case and punctuation.
    Texts shorter than one shingle match only on identical words, and texts with no words only on
    identical characters. Null text is treated as empty. Duplicate rows get the same result and
    each count towards `class_size`. Texts are never truncated, other columns are ignored, and
    empty input produces empty output.
    """
    return _find_duplicate_clusters(docs, likeness).select(
        "doc.doc_id", "class_id", "class_size", "kept"
    )


@in_steps
def drop_near_duplicates(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one input row per `near_duplicate_classes` cluster, also dropping exact duplicates."""
    duplicates = (
        _find_duplicate_clusters(docs, likeness)
        .filter("class_size > 1")
        .select("doc", "kept")
        .distinct()
    )
    duplicates = scratch.materialize(duplicates, "grouped")
    canonical = prefiltered_join(
        with_document_key(docs), duplicates.filter("kept").drop("kept")
    ).dropDuplicates(["doc"])
    return (
        without(with_document_key(docs), duplicates)
        .unionByName(canonical)
        .select("row.*")
    )


def _find_duplicate_clusters(docs: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    texts = docs.select(document_key(), make_valid_utf8("text").alias("text"))
    signed = scratch.materialize(_compute_lsh_buckets(texts, likeness), "signatures")
    members = scratch.materialize(_bucket_members(signed), "bucket-members")
    candidates = scratch.materialize(
        _with_texts(_assign_hubs(members), signed, texts), "candidates"
    )
    scored = scratch.materialize(_compare_with_hubs(candidates, likeness), "checked")
    eligible = scratch.materialize(
        _filter_by_overlap(members, scored, likeness), "seats"
    )
    bag_groups = _reassign_hot_groups(eligible, candidates, likeness)
    cells = scratch.materialize(
        _candidate_block_pairs(eligible, bag_groups, likeness), "cells"
    )

    edges = (
        union_all([scored, bag_groups])
        .filter("settled")
        .select("bag", "hub")
        .toDF("one", "other")
    )
    edges = edges.union(_compare_cells(cells, candidates, likeness))
    components = connected_components(edges.filter("one != other")).toDF(
        "bag", "component"
    )
    labelled = lookup_join(signed.select("doc", "bag"), components, ["bag"])
    labelled = labelled.select("doc", coalesce("component", "bag").alias("class"))
    labelled = scratch.materialize(labelled, "classes")
    clusters = labelled.groupBy("class").agg(
        F.min(struct(isnull("doc.doc_id"), "doc"))["doc"].alias("first"),
        count("*").alias("class_size"),
    )
    return lookup_join(labelled, clusters, ["class"]).select(
        "doc",
        col("first.doc_id").alias("class_id"),
        "class_size",
        (col("doc") == col("first")).alias("kept"),
    )


def _compute_lsh_buckets(texts: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Return each `doc` with its `bag` digest and LSH `buckets`, one per signature band."""

    def hash_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        bags = list(bagminhash.shingle_bags(batch["text"], likeness.shingle_words))
        signatures = bagminhash.compute_signatures(
            bags, likeness.bands * likeness.band_size
        )
        buckets = mix64(np.arange(likeness.bands, dtype=np.uint64))
        for values in np.split(signatures, likeness.band_size, axis=1):
            buckets = mix64(buckets + values)
        digests = np.array([xxhash.xxh3_64_intdigest(bag) for bag in bags], np.uint64)
        return pa.record_batch(
            {
                "doc": batch["doc"],
                "bag": digests.view(np.int64),
                "buckets": pa.array(list(buckets.view(np.int64))),
            }
        )

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            hash_batch(batch[chunk])
            for batch in batches
            for chunk in slice_by_bytes(batch["text"])
        )

    key_type = texts.schema["doc"].dataType.simpleString()
    return texts.mapInArrow(
        hash_partition, f"doc {key_type}, bag bigint, buckets array<bigint>"
    )


def _bucket_members(signed: DataFrame) -> DataFrame:
    """Return `bucket`, `bag` and bucket `size` for buckets containing more than one bag."""
    bags = signed.select("bag", "buckets").distinct()
    members = bags.select("bag", explode("buckets").alias("bucket"))
    shared_buckets = (
        members.groupBy("bucket").agg(count("*").alias("size")).filter("size > 1")
    )
    shared_buckets = scratch.materialize(shared_buckets, "buckets")
    prefiltered = scratch.materialize(
        bloom.prefilter(members, shared_buckets, ["bucket"]), "near-members"
    )
    return lookup_join(prefiltered, shared_buckets, ["bucket"], "inner")


def _assign_hubs(members: DataFrame) -> DataFrame:
    """Assign a `hub` to each `bag`, and flag bags that serve as hubs with `is_hub`.

    A bag's hub is the member of its buckets with the highest centrality (sum of bucket sizes).
    """
    centrality = F.sum("size").over(Window.partitionBy("bag"))
    leaders = (
        members.select(
            "bucket", struct(centrality.alias("centrality"), "bag").alias("leader")
        )
        .groupBy("bucket")
        .agg(F.max("leader").alias("leader"))
    )
    joined = lookup_join(members.drop("size"), leaders, ["bucket"], "inner")
    hubs = scratch.materialize(
        joined.groupBy("bag").agg(F.max("leader")["bag"].alias("hub")), "hubs"
    )
    hub_flags = hubs.select(
        col("hub").alias("bag"), lit(True).alias("is_hub")
    ).distinct()
    return hubs.join(hub_flags, "bag", "left")


def _with_texts(hubs: DataFrame, signed: DataFrame, texts: DataFrame) -> DataFrame:
    """Join one representative `text` per bag onto `hubs`."""
    bag_docs = hubs.join(signed.groupBy("bag").agg(F.min("doc").alias("doc")), "bag")
    return (
        prefiltered_join(texts, scratch.materialize(bag_docs, "wanted"))
        .dropDuplicates(["doc"])
        .drop("doc")
    )


def _compare_with_hubs(candidates: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Compute each bag's `shingles` count and `similarity` to its hub, marking matches `settled`.

    `apart` holds all of a hub's shingles or, for any other bag, those missing from its hub.
    """

    def compare_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        bags = bagminhash.shingle_bags(batch["text"], likeness.shingle_words)
        hub_bags = bagminhash.shingle_bags(batch["hub_text"], likeness.shingle_words)
        results = {"shingles": [], "similarity": [], "apart": []}
        for bag, hub, is_hub in zip(bags, hub_bags, batch["is_hub"].to_pylist()):
            similarity, diff = bagminhash.compare_bags(bag, hub)
            results["shingles"].append(len(bag))
            results["similarity"].append(similarity)
            results["apart"].append(
                (bagminhash.bag_to_set(bag) if is_hub else diff).view(np.int64)
            )
        return pa.record_batch(
            {name: batch[name] for name in ("bag", "hub", "is_hub")} | results
        )

    def compare_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            compare_batch(batch[chunk])
            for batch in batches
            for chunk in slice_by_bytes(batch["text"])
        )

    hub_texts = (
        candidates.filter("is_hub").select("bag", "text").toDF("hub", "hub_text")
    )
    scored = lookup_join(candidates, hub_texts, ["hub"], "inner").mapInArrow(
        compare_partition,
        "bag long, hub long, is_hub boolean, shingles long, similarity double, apart array<long>",
    )
    return scored.withColumn("settled", col("similarity") >= likeness.threshold)


def _filter_by_overlap(
    members: DataFrame, scored: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Keep members with enough shared shingles to possibly match their bucket's smallest bag."""
    unique_counts = (
        scored.select("bag", "is_hub", explode("apart").alias("shingle"))
        .groupBy("shingle")
        .agg(
            expr("count(*) = 1 AND count(is_hub) = 0 AS is_private"),
            F.min("bag").alias("bag"),
        )
        .filter("is_private")
        .groupBy("bag")
        .agg(count("*").alias("private"))
    )
    bags = scored.drop("is_hub", "apart").join(unique_counts, "bag", "left")
    member_stats = scratch.materialize(
        members.drop("size").join(bags, "bag"), "members"
    )
    min_sizes = member_stats.groupBy("bucket").agg(F.min("shingles").alias("smallest"))
    max_overlap = col("shingles") - zeroifnull("private")
    upper_bound = max_overlap / (
        zeroifnull("private") + greatest("smallest", max_overlap)
    )
    return lookup_join(member_stats, min_sizes, ["bucket"]).filter(
        upper_bound >= likeness.threshold
    )


def _reassign_hot_groups(
    eligible: DataFrame, candidates: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Reassign hubs in hot groups and return each `bag` with its `shingles` and `GROUP_KEY`."""
    empty_bins = array().cast("array<struct<hub: bigint, number: bigint>>")
    hub_bin = struct("hub", floor(col("similarity") * DISTANCE_BINS).alias("number"))
    updated_bins = array_append("rings", hub_bin)
    bags = eligible.select("bag", "shingles", "hub", "similarity", "settled").distinct()
    bags = scratch.materialize(bags.withColumn("rings", empty_bins), "seated")
    finalized = []
    while True:
        hot_hubs = bags.filter("NOT settled").groupBy("hub").agg(_block_count(likeness))
        hot_hubs = hot_hubs.filter(col("load") > HOT_GROUP_BLOCKS).select("hub")
        if hot_hubs.isEmpty():
            break
        binned = lookup_join(bags, hot_hubs, ["hub"], "left_semi")
        binned = scratch.materialize(binned.withColumn("rings", updated_bins), "ringed")
        finalized += [
            lookup_join(bags, hot_hubs, ["hub"], "left_anti"),
            binned.filter("settled"),
        ]
        bags = _with_local_hubs(
            binned.filter("NOT settled"), eligible, candidates, likeness
        )
        if bags.agg(avg(col("settled").cast("int"))).first()[0] < RESOLVED_FRACTION:
            break
    if not finalized:
        return bags
    # Bags are replicated to each group in their buckets, so keep only bins that fill a whole block.
    bags = _with_block_counts(
        scratch.materialize(union_all([*finalized, bags]), "seated"), likeness
    )
    bins = when(col("load") >= 1, col("rings")).otherwise(empty_bins)
    return scratch.materialize(bags.withColumn("rings", bins).drop("load"), "seated")


def _with_local_hubs(
    hot_bags: DataFrame,
    eligible: DataFrame,
    candidates: DataFrame,
    likeness: SimilarityConfig,
) -> DataFrame:
    """Select new hubs among `hot_bags` and compare each bag with its hub, preserving `rings`."""
    members = eligible.select("bucket", "bag").join(hot_bags, "bag", "left_semi")
    members = scratch.materialize(members, "crowd-members")
    sizes = members.groupBy("bucket").agg(count("*").alias("size"))
    hubs = _assign_hubs(lookup_join(members, sizes, ["bucket"]))
    texts = scratch.materialize(
        prefiltered_join(candidates.select("bag", "text"), hubs, "bag"), "crowd"
    )
    scored = _compare_with_hubs(texts, likeness).drop("is_hub", "apart")
    return scratch.materialize(
        scored.join(hot_bags.select("bag", "rings"), "bag"), "seated"
    )


def _block_count(likeness: SimilarityConfig) -> Column:
    """Build the `load` aggregate: the fractional number of blocks that a group of bags fills."""
    shingle_count = F.sum(greatest("shingles", lit(MIN_SHINGLES)))
    return (shingle_count / likeness.block_shingles).alias("load")


def _with_block_counts(bags: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    return lookup_join(
        bags, bags.groupBy(*GROUP_KEY).agg(_block_count(likeness)), GROUP_KEY, "inner"
    )


def _can_skip_comparison(
    left: Column, right: Column, likeness: SimilarityConfig
) -> Column:
    """Check whether two groups are already connected through a hub or too distant to match."""

    def exceeds_max_distance(left_bin: Column, right_bin: Column) -> Column:
        min_distance = (
            F.abs(left_bin["number"] - right_bin["number"]) - 1
        ) / DISTANCE_BINS
        return (left_bin["hub"] == right_bin["hub"]) & (
            min_distance > 1 - likeness.threshold
        )

    is_connected = left["settled"] & right["settled"] & (left["hub"] == right["hub"])
    is_distant = array_contains(
        zip_with(left["rings"], right["rings"], exceeds_max_distance), True
    )
    return is_connected | is_distant.eqNullSafe(True)


def _candidate_block_pairs(
    members: DataFrame, bag_groups: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Assign bags to each block pair (`cell`) to compare, with `on_left` and `on_right` flags."""
    group = struct(*GROUP_KEY, ceil("load").alias("blocks")).alias("party")
    groups = _with_block_counts(bag_groups, likeness).select("bag", group)
    members = scratch.materialize(
        members.select("bucket", "bag").join(groups, "bag"), "parties"
    )

    bucket_groups = members.select("bucket", col("party").alias("met")).distinct()
    comparisons = (
        lookup_join(members, bucket_groups, ["bucket"], "inner")
        .filter(~_can_skip_comparison(col("party"), col("met"), likeness))
        .select("bag", "party", "met")
        .distinct()
        .withColumn("block", explode(sequence(lit(0), col("met.blocks") - 1)))
    )
    src = struct("party", pmod("bag", "party.blocks").alias("block"))
    dst = struct(col("met").alias("party"), "block")
    cell = struct(least(src, dst).alias("left"), greatest(src, dst).alias("right"))
    return comparisons.select(
        "bag",
        cell.alias("cell"),
        (src <= dst).alias("on_left"),
        (src >= dst).alias("on_right"),
    )


def _compare_cells(
    cells: DataFrame, candidates: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Return spanning edges (`one`, `other`) that connect the matching bags in each block pair."""

    def compare_blocks(cell: pa.Table) -> pa.Table:
        sides = [cell.filter(cell[side]) for side in ("on_left", "on_right")]
        left, right = (
            list(bagminhash.shingle_bags(side["text"], likeness.shingle_words))
            for side in sides
        )
        similarities = (
            bagminhash.pairwise_similarities(left, right) if left and right else ()
        )
        edges = spanning_edges(
            (row >= likeness.threshold for row in similarities), len(right)
        )
        endpoints = np.array(list(edges), np.int64).reshape(-1, 2).T
        return pa.table(
            [side["bag"].take(idx) for side, idx in zip(sides, endpoints)],
            ["one", "other"],
        )

    return (
        prefiltered_join(candidates.select("bag", "text"), cells, "bag")
        .groupBy("cell")
        .applyInArrow(compare_blocks, "one bigint, other bigint")
    )
