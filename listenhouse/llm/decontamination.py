"""Detect benchmark questions in a corpus, including copies with changed numbers, names or units.

A text's *template* is its tokens with numbers, names and units replaced by placeholders. Sliding
windows (n-grams) of both the template and the plain tokens are joined to the benchmark's windows
by hash. Windows that match an item at the same document offset form an *alignment*, which counts
only if its placeholder substitutions are consistent. Only built-in Spark functions are used.

A document's fingerprint (`trace`) is a hash of its matched windows, with their tokens and relative
offsets. Each distinct fingerprint is evaluated once, which avoids a join explosion when many
documents and items share a passage, such as a common instruction.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    arrays_zip,
    bit_xor,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count_if,
    explode,
    get,
    inline,
    isnotnull,
    least,
    lit,
    lower,
    ltrim,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    split,
    struct,
    transform,
    xxhash64,
)

from listenhouse import scratch
from listenhouse.llm.documents import document_key, in_steps, with_document_key, without
from listenhouse.operators import bloom
from listenhouse.operators.joins import lookup_join

NUMBER = "<number>"
NAME = "<name>"
UNIT = "<unit>"
# English number words, and measurement and currency units (recognised only after a number).
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen
""".split()
UNIT_WORDS = """
    mm cm m km millimeter centimeter meter kilometer millimetre centimetre metre kilometre
    inch inches foot feet ft yard mile mg g kg gram kilogram ounce oz pound lb ton tonne
    ml l liter litre milliliter millilitre cup pint quart gallon
    second sec minute min hour hr h day week month year mph kph degree percent
    dollar cent euro yen rupee
""".split()
TOKEN = r"[\p{L}\p{M}]+|\p{Nd}+(?:[.,]\p{Nd}+)*+|[%\p{Sc}]"
# (pattern, replacement) rules, applied in order. Each token must be preceded by one space.
PLACEHOLDER_RULES = (
    (rf" (?:\p{{Nd}}[^ ]*|(?i:{'|'.join(NUMBER_WORDS)})(?![^ ]))", f" {NUMBER}"),
    (rf"{NUMBER} (?i:(?:{'|'.join(UNIT_WORDS)})s?)(?![^ ])", f"{NUMBER} {UNIT}"),
    (r" [%\p{Sc}]", f" {UNIT}"),
    (r" \p{Lu}\p{M}*\p{Ll}[^ ]*", f" {NAME}"),
)
# Minimum non-placeholder tokens in a template window. With fewer, any tabular text would match.
MIN_FIXED_TOKENS = 3
# Maximum rows (about 64 MB) in the Bloom filter that prefilters the corpus windows.
MAX_FILTER_WORDS = 1 << 22


@dataclass(frozen=True)
class MatchCriteria:
    """Thresholds for deciding that a document contains a benchmark item.

    Across consistent alignments, the document must either exactly match `equal_tokens` of the
    item's tokens (or half of them, if fewer), or match the fraction `share` of its template. Items
    shorter than `window` must match in full. Items under `shortest_item` tokens are too short to
    indicate contamination and never match.
    """

    window: int = 8
    equal_tokens: int = 13
    share: float = 0.8
    shortest_item: int = 4


@in_steps
def find_leaks(
    docs: DataFrame, benchmark: DataFrame, evidence: MatchCriteria = MatchCriteria()
) -> DataFrame:
    """Find the benchmark items (`item_id`, `text`) contained in each document.

    Returns `doc_id`, `item_id`, the `item_tokens` and `matched_tokens` counts, and whether the
    item is `reparameterised` in the document. Matching ignores case and punctuation. Null and
    empty texts never match, null is a valid id, and duplicate rows in either input are reported
    once. Texts are never truncated, other columns are ignored, and the result is empty if either
    input is empty.
    """
    fingerprints, leaks = _find_fingerprints_and_leaks(docs, benchmark, evidence)
    doc_leaks = lookup_join(fingerprints, leaks, ["trace"], "inner")
    return doc_leaks.select("doc.doc_id", *leaks.drop("trace").columns)


@in_steps
def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, evidence: MatchCriteria = MatchCriteria()
) -> DataFrame:
    """Aggregate the results of `find_leaks` for every row of `docs`.

    Returns `doc_id`, a `contaminated` flag, the number of matched items (`n_items`), their total
    `matched_tokens` and the number of reparameterised items (`n_reparameterised`).
    """
    counts = {
        "n_items": F.count("*"),
        "matched_tokens": F.sum("matched_tokens"),
        "n_reparameterised": count_if("reparameterised"),
    }
    fingerprints, leaks = _find_fingerprints_and_leaks(docs, benchmark, evidence)
    totals = leaks.groupBy("trace").agg(
        *(count.alias(name) for name, count in counts.items())
    )
    return (
        docs.select(document_key())
        .join(lookup_join(fingerprints, totals, ["trace"], "inner"), "doc", "left")
        .select("doc.doc_id", isnotnull("n_items").alias("contaminated"), *counts)
        .fillna(0, list(counts))
    )


@in_steps
def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, evidence: MatchCriteria = MatchCriteria()
) -> DataFrame:
    """Return the rows of `docs` with no `find_leaks` match, keeping all columns and duplicates."""
    fingerprints, leaks = _find_fingerprints_and_leaks(docs, benchmark, evidence)
    contaminated = lookup_join(
        fingerprints, leaks.select("trace").distinct(), ["trace"], "left_semi"
    )
    return without(
        with_document_key(docs), scratch.materialize(contaminated, "leaking")
    ).select("row.*")


def tokenize_with_template(texts: DataFrame) -> DataFrame:
    """Replace `text` with two equal-length arrays: lowercase `tokens` and their `template`."""
    tokens = regexp_extract_all(coalesce("text", lit("")), lit(TOKEN), 0)
    texts = texts.withColumn("text", concat_ws(" ", lit(""), tokens))
    template = col("text")
    for pattern, replacement in PLACEHOLDER_RULES:
        template = regexp_replace(template, pattern, replacement)
    text_cols = {"tokens": col("text"), "template": template}
    return texts.withColumns(
        {name: split(lower(ltrim(column)), " ") for name, column in text_cols.items()}
    ).drop("text")


def _find_fingerprints_and_leaks(
    docs: DataFrame, benchmark: DataFrame, evidence: MatchCriteria
) -> tuple[DataFrame, DataFrame]:
    """Return each matching `doc` with its fingerprint (`trace`), and the leaks per fingerprint."""
    item_windows = scratch.materialize(
        _benchmark_windows(benchmark, evidence), "item-windows"
    )
    matches = scratch.materialize(
        _fingerprint_matched_windows(docs, item_windows, evidence), "traced-windows"
    )
    fingerprints = scratch.materialize(
        matches.filter("at = 0").select("doc", "trace").distinct(), "traces"
    )
    windows = scratch.materialize(matches.drop("doc").distinct(), "trace-windows")
    leaks = _leaks(lookup_join(windows, item_windows, ["key"], "inner"), evidence)
    return fingerprints, scratch.materialize(leaks, "leaks")


def _fingerprint_matched_windows(
    docs: DataFrame, item_windows: DataFrame, evidence: MatchCriteria
) -> DataFrame:
    """Return each document's matched windows and `trace`, with `at` relative to the first match."""
    num_windows, widths = item_windows.agg(
        F.count("*"), collect_set(size("was"))
    ).first()
    num_words = min(max(num_windows, 1), MAX_FILTER_WORDS)
    bloom_filter = broadcast(bloom.summarize(item_windows, ["key"], num_words))

    windows = _explode_windows(
        tokenize_with_template(docs.select(document_key(), "text")),
        widths or [evidence.window],
    )
    candidates = bloom.probe(windows, bloom_filter, ["key"], num_words).filter(
        "maybe_held"
    )
    candidates = candidates.select(
        "doc", "key", "at", _slice_window("tokens").alias("now")
    )
    candidates = scratch.materialize(candidates, "near-windows")
    matches = lookup_join(
        candidates, item_windows.select("key").distinct(), ["key"], "left_semi"
    ).distinct()

    by_doc = Window.partitionBy("doc")
    matches = matches.withColumn("at", col("at") - F.min("at").over(by_doc))
    return matches.withColumn(
        "trace", bit_xor(xxhash64("key", "at", "now")).over(by_doc)
    )


def _leaks(hits: DataFrame, evidence: MatchCriteria) -> DataFrame:
    num_matched = F.count("*")
    num_equal = count_if("is_equal")
    return (
        _consistent_tokens(hits)
        .groupBy("trace", "item", "place")
        .agg(bool_or(col("was") == col("now")).alias("is_equal"))
        .groupBy("trace", "item")
        .agg(num_matched.alias("matched_tokens"), num_equal.alias("equal"))
        .filter(
            (
                col("equal")
                >= least(lit(evidence.equal_tokens), col("item.item_tokens") / 2)
            )
            | (col("matched_tokens") / col("item.item_tokens") >= evidence.share)
        )
        .withColumn("reparameterised", col("equal") < col("matched_tokens"))
        .select(
            "trace",
            "item.item_id",
            "item.item_tokens",
            "matched_tokens",
            "reparameterised",
        )
    )


def _explode_windows(texts: DataFrame, widths: list[int]) -> DataFrame:
    """Explode `tokenize_with_template` output into windows with an offset `at`, `width` and `key`.

    Each window is hashed from both the template and the plain tokens. Names are detected by
    capitalization, so the plain tokens are needed to match copies that change case.
    """
    source_cols = {"token_hashes": "tokens", "template_hashes": "template"}
    hash_cols = {
        name: transform(source, lambda t: xxhash64(t))
        for name, source in source_cols.items()
    }
    variants = [
        struct(
            xxhash64(lit(seed), *(get(name, col("at") + i) for i in range(width))),
            lit(width),
            lit(source == "template"),
        ).cast("struct<key: bigint, width: int, is_template: boolean>")
        for seed, (name, source) in enumerate(source_cols.items())
        for width in sorted(widths)
    ]
    return (
        texts.withColumns(hash_cols)
        .withColumn("at", explode(sequence(lit(0), size("tokens") - 1)))
        .select(*texts.columns, "at", inline(array(*variants)))
        .filter(col("at") + col("width") <= size("tokens"))
    )


def _benchmark_windows(benchmark: DataFrame, evidence: MatchCriteria) -> DataFrame:
    items = benchmark.select("item_id", "text").distinct()
    items = items.withColumn("text_hash", xxhash64("text"))
    widths = list(
        range(min(evidence.shortest_item, evidence.window), evidence.window + 1)
    )
    fixed_tokens = reduce(array_remove, (NUMBER, NAME, UNIT), _slice_window("template"))
    return (
        _explode_windows(tokenize_with_template(items), widths)
        .filter(col("width") == least(size("tokens"), lit(evidence.window)))
        .filter(~col("is_template") | (size(fixed_tokens) >= MIN_FIXED_TOKENS))
        .select(
            "key",
            "is_template",
            struct("item_id", "text_hash", size("tokens").alias("item_tokens")).alias(
                "item"
            ),
            sequence("at", col("at") + col("width") - 1).alias("place"),
            _slice_window("template").alias("kind"),
            _slice_window("tokens").alias("was"),
        )
    )


def _consistent_tokens(hits: DataFrame) -> DataFrame:
    """Return one row per token of each consistent alignment.

    Rows have the position in the item (`place`), the item's token (`was`) and the document's token
    (`now`). An alignment is consistent if a repeated value always has the same replacement and
    distinct names remain distinct. The tokens collected per alignment are bounded by item length.
    """
    tokens = hits.select(
        "trace",
        "item",
        "is_template",
        (col("at") - col("place")[0]).alias("shift"),
        explode(arrays_zip("place", "kind", "was", "now")).alias("token"),
    )

    def count_distinct(kinds: list[str], *fields: str) -> Column:
        placeholders = F.filter("tokens", lambda token: token["kind"].isin(kinds))
        values = transform(
            placeholders, lambda token: array(*(token[name] for name in fields))
        )
        return size(array_distinct(values))

    all_kinds = [NUMBER, NAME, UNIT]
    return (
        tokens.groupBy("trace", "item", "is_template", "shift")
        .agg(collect_set("token").alias("tokens"))
        .filter(
            count_distinct(all_kinds, "kind", "was")
            == count_distinct(all_kinds, "kind", "was", "now")
        )
        .filter(count_distinct([NAME], "was") == count_distinct([NAME], "now"))
        .select("trace", "item", inline("tokens"))
    )


def _slice_window(array_col: str) -> Column:
    return F.slice(array_col, col("at") + 1, col("width"))
