"""Resample corpus sources to target weights, rounding copy counts with pivotal sampling.

Rounding each document's copy count independently can miss a source's target by many documents.
The pivotal method (Deville and Tillé, 1998) randomly transfers mass between two fractional counts
until one is an integer. This preserves each expected count and the total number of words, so a
source misses its target by at most half a document.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    inline,
    least,
    lit,
    pmod,
    regexp_count,
    sequence,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from listenhouse import scratch
from listenhouse.llm.documents import document_key, in_steps, with_document_key
from listenhouse.operators.joins import lookup_join, union_all

# Approximate number of fractional counts per node of the reduction tree.
FAN_IN = 128
WORD = r"[^\x20\x09-\x0D]+"


class CorpusMixer:
    """Samples weighted mixes of a corpus using precomputed document and source sizes.

    Document size is the word count after splitting on ASCII whitespace, or zero for null text.
    Null is a valid source. Rows with the same id, text and source are rounded together and get
    the same copy count. Documents are never truncated, other columns are passed through, and
    empty input produces empty output.
    """

    def __init__(self, docs: DataFrame):
        size = coalesce(regexp_count("text", lit(WORD)), lit(0)).cast("bigint")
        units = docs.groupBy(
            document_key(), _null_safe_source_key("source"), size.alias("size")
        )
        self._docs = docs
        self._units = scratch.materialize(units.agg(count("*").alias("rows")), "sizes")
        sources = self._units.groupBy("origin").agg(
            F.sum(col("size") * col("rows")).alias("source_size"),
            count("*").alias("units"),
        )
        self._sources = scratch.materialize(sources, "sources")

    def sources(self) -> DataFrame:
        """Return each `source` with its total word count, `source_size`."""
        return self._sources.select("origin.source", "source_size")

    def targets(
        self, weights: DataFrame, budget: float, max_copies: float
    ) -> DataFrame:
        """Compute the `target` word count for each `source`.

        Allocates `budget` times the corpus word count in proportion to `weight`. Each source is
        capped at `max_copies` times its size, and the excess is redistributed to the others.
        Sources without a positive weight get zero, and multiple weights for a source are summed.
        """
        weights = weights.filter("weight > 0").groupBy(_null_safe_source_key("source"))
        weights = weights.agg(F.sum("weight").cast("double").alias("weight"))
        sources = self._sources.join(weights, "origin", "left").fillna(0.0, ["weight"])
        sources = scratch.materialize(sources, "weighted-sources")
        weight = col("weight")
        cap = col("source_size") * float(max_copies)

        # Water-filling: raise the words per unit of weight until no more sources reach their cap.
        level = 0.0
        while True:
            is_capped = weight * level >= cap
            remaining = F.sum("source_size") * budget - F.sum(
                when(is_capped, cap).otherwise(0)
            )
            next_level = sources.agg(
                try_divide(remaining, F.sum(when(~is_capped, weight)))
            ).first()[0]
            if next_level is None or next_level <= level:
                break
            level = next_level
        return sources.select(
            "origin.source", least(weight * level, cap).alias("target")
        )

    def plan(
        self, targets: DataFrame, seed: int = 0, fan_in: int = FAN_IN
    ) -> DataFrame:
        """Return `doc_id`, `source`, `size`, `source_size`, `target` and `copies` for each row.

        `copies` is `target / source_size`, rounded up or down; documents with no words are rounded
        down. The plan is deterministic for the same rows and seed, regardless of partitioning.
        """
        rounded = _round_copies(self._units, self._with_targets(targets), seed, fan_in)
        return rounded.withColumn("row", explode(sequence(lit(1), "rows"))).select(
            "doc.doc_id", "origin.source", "size", "source_size", "target", "copies"
        )

    def draw(
        self, targets: DataFrame, seed: int = 0, fan_in: int = FAN_IN
    ) -> DataFrame:
        """Return the mixed corpus, replicating each input row by its copy count in `plan`."""
        rounded = _round_copies(self._units, self._with_targets(targets), seed, fan_in)
        sampled = rounded.filter("copies > 0").select("doc", "origin", "copies")
        return (
            with_document_key(self._docs)
            .withColumn("origin", _null_safe_source_key("row.source"))
            .join(sampled, ["doc", "origin"])
            .select(inline(array_repeat("row", col("copies").cast("int"))))
        )

    def _with_targets(self, targets: DataFrame) -> DataFrame:
        targets = targets.groupBy(_null_safe_source_key("source"))
        targets = targets.agg(F.sum("target").cast("double").alias("target"))
        sources = self._sources.join(targets, "origin", "left").fillna(0.0, ["target"])
        return scratch.materialize(sources, "targets")


def _null_safe_source_key(source_col: str) -> Column:
    """Wrap the source column in a struct to make a null-safe join key."""
    return struct(col(source_col).alias("source")).alias("origin")


@in_steps
def _round_copies(
    units: DataFrame, sources: DataFrame, seed: int, fan_in: int
) -> DataFrame:
    """Add `copies` by tree reduction. Each node passes up at most one fractional count."""
    rate = coalesce(try_divide("target", "source_size"), lit(0.0))
    word_count = col("size") * col("rows")
    pending = lookup_join(units, sources, ["origin"], "inner").withColumns(
        {"copies": floor(rate), "words": word_count, "mass": rate % 1 * word_count}
    )
    is_fractional = (col("mass") > 0) & (col("mass") < col("words"))
    max_units = sources.agg(F.max("units")).first()[0] or 0

    resolved, subtree_size = [], 1
    while subtree_size < max_units:
        subtree_size *= fan_in
        seeded_hash = xxhash64("doc", lit(seed), lit(subtree_size))
        nodes = pending.withColumns(
            {
                "node": pmod(xxhash64(seeded_hash), ceil(col("units") / subtree_size)),
                "draw": shiftrightunsigned(seeded_hash, 11) / 2.0**53,
            }
        )
        rounded = nodes.groupBy("origin", "node").applyInArrow(
            _round_node, nodes.schema
        )
        rounded = scratch.materialize(rounded.drop("node", "draw"), "rounding")
        resolved.append(rounded.filter(~is_fractional))
        pending = rounded.filter(is_fractional)
    # At most one fractional count remains per source; round it to the nearest integer.
    copies = col("copies") + (col("mass") > col("words") / 2).cast("bigint")
    return union_all([*resolved, pending]).withColumn("copies", copies)


def _round_node(node: pa.Table) -> pa.Table:
    """Redistribute `mass` within a node until at most one row has `0 < mass < words`."""
    # Process long documents first, so the remaining fraction tends to belong to a short one.
    node = node.sort_by([("words", "descending"), ("draw", "ascending")])
    masses = pivotal_sample(
        *(node[name].to_pylist() for name in ("mass", "words", "draw"))
    )
    return node.set_column(
        node.column_names.index("mass"), "mass", pa.array(masses, pa.float64())
    )


def pivotal_sample(
    masses: list[float], sizes: list[int], draws: list[float]
) -> list[float]:
    """Round all but at most one mass to zero or its size, pairwise, using uniform `draws`."""
    masses, pivot = list(masses), None
    for i, (size, draw) in enumerate(zip(sizes, draws)):
        if not 0 < masses[i] < size:
            continue
        if pivot is not None:
            total = masses[pivot] + masses[i]
            pivot_max = min(total, sizes[pivot])
            current_max = min(total, size)
            pivot_min = total - current_max
            if draw * (pivot_max - pivot_min) < masses[pivot] - pivot_min:
                masses[pivot], masses[i] = pivot_max, total - pivot_max
            else:
                masses[pivot], masses[i] = pivot_min, current_max
        if pivot is None or not 0 < masses[pivot] < sizes[pivot]:
            pivot = i if 0 < masses[i] < size else None
    return masses
