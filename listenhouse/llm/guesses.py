"""Password strength estimation by minimum-cost segmentation (based on Wheeler, 2016).

Costs are measured in bits (log2 of the number of guesses), so segment costs are additive.
"""

import math
import re
import string
from collections.abc import Iterator, Sequence
from datetime import date
from itertools import accumulate
from typing import NamedTuple

# Common words in passwords and documentation placeholders, most likely first.
COMMON_WORDS = """
    password secret token key api admin test your my the here example changeme change me none null
    true false default required optional string value empty hidden redacted placeholder sample dummy
    user name pass root login welcome letmein hello love master dragon monkey shadow sunshine
    princess football baseball soccer hockey summer winter spring autumn fall super man star moon
    sun blue red green black white orange purple silver gold tiger lion eagle bear wolf horse cat
    dog fish apple banana cherry coffee cookie cheese pepper flower angel happy lucky magic money
    power freedom trust hunter killer ninja pirate king queen prince baby family friend home house
    world computer internet server database system office company access private public secure
    correct battery staple new old first last john david michael james robert mary anna sarah
    january february march april may june july august september october november december
""".split()
# US keyboard rows, unshifted and shifted. Leading spaces align the keys across rows.
KEYBOARD = (
    ("`1234567890-=", "~!@#$%^&*()_+"),
    (" qwertyuiop[]\\", " QWERTYUIOP{}|"),
    (" asdfghjkl;'", ' ASDFGHJKL:"'),
    (" zxcvbnm,./", " ZXCVBNM<>?"),
)
KEY_POSITIONS = {
    key: (row, column)
    for row, layers in enumerate(KEYBOARD)
    for layer in layers
    for column, key in enumerate(layer)
    if key != " "
}
NEIGHBOUR_OFFSETS = {(0, -1), (0, 1), (-1, 0), (-1, 1), (1, -1), (1, 0)}
# Maps uppercase letters and leetspeak substitutions to lowercase letters.
UNLEET_TABLE = str.maketrans(
    string.ascii_uppercase + "4@31!05$7", string.ascii_lowercase + "aaeiiosst"
)
DATE_PATTERNS = [
    re.compile(f"(?=({pattern}))", re.ASCII)
    for pattern in (
        r"(?P<year>(?:19|20)\d\d)(?P<mark>[-/._]?)(?P<month>\d\d)(?P=mark)(?P<day>\d\d)",
        r"(?P<day>\d\d)(?P<mark>[-/._]?)(?P<month>\d\d)(?P=mark)(?P<year>(?:19|20)?\d\d)",
        r"(?P<month>\d\d)(?P<mark>[-/._]?)(?P<day>\d\d)(?P=mark)(?P<year>(?:19|20)?\d\d)",
    )
]
YEAR = re.compile(r"(?=((?:19|20)\d\d))", re.ASCII)
YEAR_SPAN = 200
MAX_REPEAT_PERIOD = 16
MAX_WALK_LENGTH = 32
# Per-segment overhead: an attacker must also guess which of the five segment kinds comes next.
SEGMENT_BITS = math.log2(5)


class Segment(NamedTuple):
    kind: str
    start: int
    end: int
    bits: float


class StrengthEstimator:
    """Estimates password strength using a ranked word list, most likely word first."""

    def __init__(self, words: Sequence[str] = COMMON_WORDS):
        normalized = dict.fromkeys(word.translate(UNLEET_TABLE) for word in words)
        self._ranks = {word: rank for rank, word in enumerate(normalized, 1)}
        self._beginnings = {
            prefix for word in normalized for prefix in accumulate(word)
        }

    def cheapest(self, value: str) -> tuple[float, list[Segment]]:
        """Return the minimum cost of guessing `value` and the corresponding segmentation.

        Uses dynamic programming: `costs[i]` is the minimum cost of the first `i` characters,
        ending in either a pattern match or a brute-force segment. The best brute-force start is
        tracked incrementally, so the running time is linear in the length of `value`.
        """
        matches_by_end = [[] for _ in range(len(value) + 1)]
        for segment in self.patterns(value):
            matches_by_end[segment.end].append(segment)
        prefix_bits = list(accumulate(map(character_bits, value), initial=0.0))

        costs, backpointers, start = [0.0], [None], 0
        for end in range(1, len(value) + 1):
            if (
                costs[end - 1] - prefix_bits[end - 1]
                < costs[start] - prefix_bits[start]
            ):
                start = end - 1
            brute_force = Segment(
                "brute_force", start, end, prefix_bits[end] - prefix_bits[start]
            )
            best = min(
                [*matches_by_end[end], brute_force],
                key=lambda s: costs[s.start] + s.bits,
            )
            costs.append(costs[best.start] + best.bits + SEGMENT_BITS)
            backpointers.append(best)

        segments, end = [], len(value)
        while end:
            segments.append(backpointers[end])
            end = backpointers[end].start
        return costs[-1], segments[::-1]

    def patterns(self, value: str) -> Iterator[Segment]:
        """Yield all dictionary word, date, repeat and keyboard walk matches in `value`."""
        yield from self._words(value)
        yield from _match_dates(value)
        yield from self._repeats(value)
        yield from _match_keyboard_walks(value)

    def _words(self, value: str) -> Iterator[Segment]:
        normalized = value.translate(UNLEET_TABLE)
        for start in range(len(value)):
            end = start + 1
            while (
                end <= len(value)
                and (word := normalized[start:end]) in self._beginnings
            ):
                if word in self._ranks:
                    original = value[start:end]
                    substitutions = sum(a != b for a, b in zip(original, word))
                    variant_bits = 1 if original == word.upper() else substitutions
                    yield Segment(
                        "word", start, end, math.log2(self._ranks[word]) + variant_bits
                    )
                end += 1

    def _repeats(self, value: str) -> Iterator[Segment]:
        for period in range(1, min(len(value) // 2, MAX_REPEAT_PERIOD) + 1):
            for match in re.finditer(rf"(.{{{period}}})\1+", value, re.DOTALL):
                unit = match[1]
                if (unit + unit).index(unit, 1) == period:
                    bits = (
                        self.cheapest(unit)[0]
                        - SEGMENT_BITS
                        + math.log2(len(match[0]) / period)
                    )
                    yield Segment("repeat", *match.span(), bits)


def character_bits(character: str) -> float:
    """Return the cost in bits of brute-forcing `character` within its character class."""
    if not character.isascii():
        return math.log2(100)
    return math.log2(10 if character.isdigit() else 26 if character.isalpha() else 33)


def _match_dates(value: str) -> Iterator[Segment]:
    for match in YEAR.finditer(value):
        yield Segment("date", *match.span(1), math.log2(YEAR_SPAN))
    for pattern in DATE_PATTERNS:
        for match in pattern.finditer(value):
            if _is_date(*map(int, match.group("year", "month", "day"))):
                bits = math.log2(365 * YEAR_SPAN) + 2 * len(match["mark"])
                yield Segment("date", *match.span(1), bits)


def _is_date(year: int, month: int, day: int) -> bool:
    try:
        return bool(date(year or 2000, month, day))
    except ValueError:
        return False


def _match_keyboard_walks(value: str) -> Iterator[Segment]:
    """Yield keyboard walks, scored by first key, length, and each turn's position and direction."""
    positions = [KEY_POSITIONS.get(character) for character in value]
    steps = [
        (curr[0] - prev[0], curr[1] - prev[1]) if prev and curr else None
        for prev, curr in zip(positions, positions[1:])
    ]
    for start in range(len(steps)):
        turns = 0
        for i in range(start, min(start + MAX_WALK_LENGTH - 1, len(steps))):
            if steps[i] not in NEIGHBOUR_OFFSETS:
                break
            if i > start:
                turns += steps[i] != steps[i - 1]
                choices = len(NEIGHBOUR_OFFSETS) * (i + 2 - start)
                bits = math.log2(len(KEY_POSITIONS)) + (turns + 1) * math.log2(choices)
                yield Segment("keyboard_walk", start, i + 2, bits)
