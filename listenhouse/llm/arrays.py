"""NumPy helpers for the work that tasks do on a batch of texts."""

import unicodedata
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are worked on in slices of about this size, whose arrays fit the processor's cache.
SLICE_BYTES = 1 << 18

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, so that related inputs give unrelated outputs."""
    values = (values ^ (values >> 30)) * MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * MULTIPLIERS[1]
    return values ^ (values >> 31)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """`range(start, start + length)` for each pair, end to end."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - (np.cumsum(lengths) - lengths), lengths
    )


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The starts and lengths of the stretches over which none of the columns changes."""
    changes = np.ones(len(columns[0]) + 1, bool)
    changes[1:-1] = False
    for column in columns:
        changes[1:-1] |= column[1:] != column[:-1]
    bounds = changes.nonzero()[0]
    return bounds[:-1], bounds[1:] - bounds[:-1]


def slice_by_bytes(
    texts: pa.Array | pa.ChunkedArray, size: int = SLICE_BYTES
) -> Iterator[slice]:
    """Consecutive slices of whole texts, each of about `size` bytes or one longer text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
    starts, _ = find_runs(np.cumsum(sizes + 1) // size)
    return (slice(*bounds) for bounds in pairwise([*starts.tolist(), len(texts)]))


class TokenizedTexts:
    """The words of some texts: runs of letters, marks and digits of any script, without case."""

    def __init__(self, texts: list[str]):
        joined = " ".join(["", *texts, ""])
        codes = np.frombuffer(joined.encode("utf-32-le"), np.uint32).astype(np.intp)
        seen = np.bincount(codes).nonzero()[0]
        folded = np.zeros(seen[-1] + 1, np.uint64)
        folded[seen] = [
            ord(letter.lower()[0]) if unicodedata.category(letter)[0] in "LMN" else 0
            for letter in map(chr, seen.tolist())
        ]
        letters = mix64(folded)[codes]
        bounds = find_runs(letters != 0)[0]
        self._starts = bounds[1::2]
        self._ends = bounds[2::2]
        self._powers = np.cumprod(np.full(len(codes), GOLDEN_GAMMA))
        self._sums = np.cumsum(letters * self._powers)
        text_ends = np.cumsum([0, *(len(text) + 1 for text in texts)])
        self.per_text: np.ndarray = np.diff(self._starts.searchsorted(text_ends))

    def hashes(self, letters: int | None = None) -> np.ndarray:
        """A 64-bit hash of every word in order, or of its first `letters` letters."""
        ends = (
            self._ends
            if letters is None
            else np.minimum(self._ends, self._starts + letters)
        )
        # One polynomial runs over all texts. A word's part of it is shifted back to the origin.
        inverse = np.uint64(pow(int(GOLDEN_GAMMA), -len(self._sums), 1 << 64))
        shifts = self._powers[-self._starts] * inverse
        return mix64((self._sums[ends - 1] - self._sums[self._starts - 1]) * shifts)
