"""Bloom filter cascade for exact set membership over a known key universe (Larisch et al., 2017).

The first filter stores the member keys. The second stores the first filter's false positives
from the universe, the third stores the member keys that pass the second, and so on until a
filter has no false positives. Building and probing use only built-in Spark functions.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    col,
    conv,
    explode,
    expr,
    forall,
    getbit,
    lit,
    pmod,
    shiftright,
    substring,
    when,
    xxhash64,
)

from listenhouse import scratch

# Size limit for a cascade. One with `MAX_KEYS` member keys uses less than half of it.
MAX_BYTES = 16 << 20
MAX_KEYS = 2_000_000
# A level's false positive rate is 2 ** -NUM_HASHES. Each level costs a few Spark jobs, so the
# rate is set lower than the one that would minimize the cascade's size.
NUM_HASHES = 8


@dataclass(frozen=True)
class Level:
    """One Bloom filter. `number` seeds its hashes, so levels have independent false positives."""

    number: int
    hashes: int
    bits: bytes

    @classmethod
    def of(
        cls, keys: DataFrame, level_number: int, hashes: int, num_words: int
    ) -> "Level":
        positions = _bit_positions(col("key"), level_number, hashes, 64 * num_words)
        nonzero_words = (
            keys.select(explode(positions).alias("place"))
            .groupBy(shiftright("place", 6))
            .agg(bit_or(expr("shiftleft(1L, int(place % 64))")))
        )
        bits = bytearray(8 * num_words)
        for word_idx, value in nonzero_words.collect():
            bits[8 * word_idx : 8 * word_idx + 8] = value.to_bytes(
                8, "little", signed=True
            )
        return cls(level_number, hashes, bytes(bits))

    def passes(self, key: Column) -> Column:
        def is_bit_set(pos: Column) -> Column:
            byte = substring(lit(self.bits), shiftright(pos, 3).cast("int") + 1, lit(1))
            return (
                getbit(conv(F.hex(byte), 16, 10).cast("int"), (pos % 8).cast("int"))
                == 1
            )

        return forall(
            _bit_positions(key, self.number, self.hashes, 8 * len(self.bits)),
            is_bit_set,
        )


@dataclass(frozen=True)
class Cascade:
    """A sequence of Bloom filters that separates member keys from the rest of their universe."""

    levels: tuple[Level, ...]

    @classmethod
    def build(
        cls,
        members: DataFrame,
        universe: DataFrame,
        hashes: int = NUM_HASHES,
        most_bytes: int = MAX_BYTES,
    ) -> "Cascade":
        """Build a cascade from two DataFrames with a `key` column, ignoring duplicates and nulls.

        The universe is scanned once, and only keys that pass the first level are shuffled. Each
        level is sized from a row count, so a level that would take the cascade over `most_bytes`
        raises `ValueError` before it is collected to the driver.
        """
        members = scratch.materialize(
            members.select("key").dropna().distinct(), "listed-keys"
        )
        included = members
        excluded = universe.select("key").dropna()
        levels = []
        while num_keys := included.count():
            # The universe may be far larger than the member set, so level 0 uses more hashes.
            level_hashes = hashes if levels else 2 * hashes
            num_words = math.ceil(num_keys * level_hashes / math.log(2) / 64)
            if 8 * num_words + sum(len(level.bits) for level in levels) > most_bytes:
                raise ValueError(f"the cascade would take more than {most_bytes} bytes")
            level = Level.of(included, len(levels), level_hashes, num_words)
            false_positives = excluded.filter(level.passes(col("key")))
            if not levels:
                false_positives = false_positives.distinct().join(
                    members, "key", "left_anti"
                )
            levels.append(level)
            included, excluded = (
                scratch.materialize(false_positives, "false-positives"),
                included,
            )
        return cls(tuple(levels))

    def holds(self, key: Column) -> Column:
        """Return whether `key` is a member. Exact for member keys and for keys in the universe."""
        is_member = when(key.isNull(), False)
        for level in self.levels:
            is_member = is_member.when(~level.passes(key), level.number % 2 == 1)
        return is_member.otherwise(len(self.levels) % 2 == 1)


def _bit_positions(
    key: Column, level_number: int, hashes: int, num_bits: int
) -> Column:
    hash_values = (xxhash64(lit(level_number), lit(i), key) for i in range(hashes))
    return array(*(pmod(value, lit(num_bits)) for value in hash_values))
