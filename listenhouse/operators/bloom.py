"""A distributed Bloom filter, stored as a DataFrame so that it scales with the number of keys.

Each key sets a few bits of one 64-bit word. Building the filter is an aggregation and probing it
is a join on the word index, so neither requires the whole filter on one machine.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    bit_or,
    broadcast,
    col,
    expr,
    lit,
    pmod,
    xxhash64,
)

from listenhouse.sizes import get_broadcast_threshold

# Five keys per word and five bits per key give a false positive rate just under 1%.
KEYS_PER_WORD = 5
BITS_PER_KEY = 5
# Minimum filter size, so that small key sets produce almost no false positives.
MIN_WORDS = 1024
# Maximum filter size to broadcast: 64 MB, enough for twenty million keys.
MOST_BROADCAST_WORDS = 1 << 22


def summarize(df: DataFrame, key: Sequence[str], words: int) -> DataFrame:
    """Build a Bloom filter over the keys of `df`, as at most `words` rows of `word` and `bits`."""
    return merge(_with_hashes(df, key, words).select("word", _bit_mask().alias("bits")))


def merge(filters: DataFrame) -> DataFrame:
    """Merge the rows of several Bloom filters, which must have the same number of words."""
    return filters.groupBy("word").agg(bit_or("bits").alias("bits"))


def probe(
    df: DataFrame, bloom_filter: DataFrame, key: Sequence[str], words: int
) -> DataFrame:
    """Add `maybe_held`, which is false only if the row's key is definitely not in the filter."""
    might_contain = col("bits").bitwiseAND(_bit_mask()).eqNullSafe(_bit_mask())
    return (
        _with_hashes(df, key, words)
        .join(bloom_filter, "word", "left")
        .select(*df.columns, might_contain.alias("maybe_held"))
    )


def screen(df: DataFrame, build_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Probe `df` against a Bloom filter of the keys in `build_df`, without shuffling `df`.

    The filter is sized from an approximate key count and broadcast. If it would exceed
    `MOST_BROADCAST_WORDS`, or broadcasting is disabled, every row is marked `maybe_held`.
    """
    if get_broadcast_threshold(df.sparkSession) >= 0:
        num_keys = build_df.agg(approx_count_distinct(xxhash64(*key))).first()[0]
        words = max(num_keys // KEYS_PER_WORD, MIN_WORDS)
        if words <= MOST_BROADCAST_WORDS:
            return probe(df, broadcast(summarize(build_df, key, words)), key, words)
    return df.withColumn("maybe_held", lit(True))


def prefilter(df: DataFrame, build_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Keep rows that pass `screen`: all with a key in `build_df`, plus any false positives."""
    return screen(df, build_df, key).filter("maybe_held").drop("maybe_held")


def _with_hashes(df: DataFrame, key: Sequence[str], words: int) -> DataFrame:
    key_hash = xxhash64(*key)
    return df.withColumns(
        {"word": pmod(key_hash, lit(words)), "_picks": F.hash(key_hash)}
    )


def _bit_mask() -> Column:
    bit_exprs = (
        f"shiftleft(1L, shiftright(_picks, {6 * bit}) & 63)"
        for bit in range(BITS_PER_KEY)
    )
    return expr(" | ".join(bit_exprs))
