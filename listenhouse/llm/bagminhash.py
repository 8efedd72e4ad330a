"""BagMinHash signatures (Ertl, 2018) and exact similarity for bags (multisets) of word shingles."""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from listenhouse.llm.arrays import (
    GOLDEN_GAMMA,
    TokenizedTexts,
    mix64,
    concat_ranges,
    find_runs,
    slice_by_bytes,
)

LOW_32_MASK = np.uint64(0xFFFFFFFF)
EMPTY_SLOT = np.uint64(0xFFFFFFFFFFFFFFFF)
# When few Poisson processes remain, each draws several points per step, about this many in total.
POINTS_PER_STEP = 16384
# Elements shared by at least this fraction of all pairs are counted by matrix multiplication.
DENSE_FRACTION = 1 / 256
DENSE_COLUMNS = 1024


class WeightedElements(NamedTuple):
    """The distinct elements of each bag, as parallel arrays of bag index, element and weight."""

    bag: np.ndarray
    element: np.ndarray
    weight: np.ndarray


def shingle_bags(texts: pa.Array | pa.ChunkedArray, width: int) -> Iterator[np.ndarray]:
    """Yield the sorted hashes of each text's `width`-word shingles, including duplicates.

    A text with fewer words yields a single shingle of all of them. A text with no words yields
    a single shingle hashed from its raw characters. Null is treated as an empty string.
    """
    for batch_slice in slice_by_bytes(texts):
        batch = texts[batch_slice].fill_null("").to_pylist()
        words = TokenizedTexts(batch)
        word_counts = words.per_text
        starts = np.cumsum(word_counts + width) - (word_counts + width)
        padded = np.zeros(word_counts.sum() + width * (len(batch) + 1), np.uint64)
        padded[concat_ranges(starts, word_counts)] = words.hashes()
        for text_idx in np.flatnonzero(word_counts == 0):
            padded[starts[text_idx]] = xxhash.xxh3_64_intdigest(
                batch[text_idx].encode()
            )
        shingles = np.zeros(len(padded) - width, np.uint64)
        for offset in range(width):
            shingles = mix64(shingles + padded[offset : offset - width])
        for start, count in zip(starts.tolist(), word_counts.tolist()):
            yield np.sort(shingles[start : start + max(count - width + 1, 1)])


def compute_signatures(bags: list[np.ndarray], num_slots: int) -> np.ndarray:
    """Compute a BagMinHash signature of `num_slots` values for each bag.

    Two bags agree in a slot with probability equal to their weighted Jaccard similarity.

    Each unit of an element's weight has a Poisson process whose points map to random slots, and
    each slot keeps the unit with the earliest point. Points are only drawn up to a time limit.
    The limit is doubled for bags that still have an empty slot, so it never affects the result.
    Bags must be sorted and non-empty.
    """
    lengths = np.array([len(bag) for bag in bags])
    bag_ids = np.repeat(np.arange(len(bags)), lengths)
    elements = np.concatenate(bags)
    run_starts, weights = find_runs(bag_ids, elements)
    pending = WeightedElements(bag_ids[run_starts], elements[run_starts], weights)

    min_points = np.full((len(bags), num_slots), EMPTY_SLOT)
    time_limits = num_slots * (math.log(num_slots) + 2) / lengths
    while pending.bag.size:
        _draw_points(min_points, *_first_points(pending, time_limits), time_limits)
        needs_retry = (min_points == EMPTY_SLOT).any(axis=1)[pending.bag]
        pending, time_limits = (
            WeightedElements(*(column[needs_retry] for column in pending)),
            time_limits * 2,
        )
    return (min_points & LOW_32_MASK).astype(np.uint32)


def _first_points(items: WeightedElements, time_limits: np.ndarray) -> list[np.ndarray]:
    """Return the bag, seed and time of each weight unit's first point, if within the time limit.

    Each weight interval (0, 1], (1, 2], (2, 4], ... has one process with a rate equal to its width.
    When a process is split, one half inherits its first point and the other starts from that time.
    Halves past the time limit or above the weight are pruned, which keeps large weights cheap.
    """
    num_intervals = np.frexp(items.weight - 1)[1] + 1
    item = np.repeat(np.arange(len(num_intervals)), num_intervals)
    low = (1 << concat_ranges(0, num_intervals)) >> 1
    width = np.maximum(low, 1)
    time = np.zeros(len(item))
    needs_draw = np.ones(len(item), bool)
    unit_points = []
    while item.size:
        seed = mix64(
            items.element[item] + (2 * low + width).astype(np.uint64) * GOLDEN_GAMMA
        )
        time = time + needs_draw * _to_exponential(seed) / width
        active = (time <= time_limits[items.bag[item]]) & (low < items.weight[item])
        unit = np.flatnonzero(active & (width == 1))
        split = np.flatnonzero(active & (width > 1))
        unit_points.append((items.bag[item[unit]], seed[unit], time[unit]))

        half = width[split] // 2
        lower_inherits = (seed[split] & 1).astype(bool)
        item = np.tile(item[split], 2)
        time = np.tile(time[split], 2)
        width = np.tile(half, 2)
        low = np.concatenate([low[split], low[split] + half])
        needs_draw = np.concatenate([~lower_inherits, lower_inherits])
    return [np.concatenate(column) for column in zip(*unit_points)]


def _draw_points(
    min_points: np.ndarray,
    bag: np.ndarray,
    seed: np.ndarray,
    time: np.ndarray,
    time_limits: np.ndarray,
) -> None:
    """Sample each process up to its time limit, storing each slot's earliest in `min_points`."""
    num_slots, num_drawn = min_points.shape[1], 0
    while bag.size:
        count = min(max(POINTS_PER_STEP // bag.size, 1), num_slots)
        counters = np.arange(num_drawn + 1, num_drawn + count + 1, dtype=np.uint64)
        draws = mix64(seed + counters[:, None] * GOLDEN_GAMMA)
        times = np.vstack([time, _to_exponential(draws)])
        for step in range(count):
            times[step + 1] += times[step]
        slots = bag * num_slots + ((draws & LOW_32_MASK) * num_slots >> 32).view(
            np.int64
        )
        # Positive doubles sort like their bit patterns, so time and unit can share one integer.
        points = times[:-1].view(np.uint64) & ~LOW_32_MASK | seed & LOW_32_MASK
        within_limit = times <= time_limits[bag]
        points[~within_limit[:-1]] = EMPTY_SLOT
        np.minimum.at(min_points.reshape(-1), slots.ravel(), points.ravel())
        active = within_limit[-1].nonzero()[0]
        bag = bag[active]
        seed = seed[active]
        time = times[-1][active]
        num_drawn = num_drawn + count


def _to_exponential(draws: np.ndarray) -> np.ndarray:
    return -np.log(((draws >> 32).view(np.int64) + 0.5) * 2.0**-32)


def compare_bags(left: np.ndarray, right: np.ndarray) -> tuple[float, np.ndarray]:
    """Return the weighted Jaccard similarity and the `bag_to_set` elements found only in `left`."""
    left_only = np.setdiff1d(bag_to_set(left), bag_to_set(right), assume_unique=True)
    return (len(left) - len(left_only)) / (len(right) + len(left_only)), left_only


def pairwise_similarities(
    left: list[np.ndarray], right: list[np.ndarray]
) -> Iterator[np.ndarray]:
    """For each bag in `left`, yield its weighted Jaccard similarity to every bag in `right`."""
    right_sizes = np.array([len(bag) for bag in right])
    elements = np.concatenate([bag_to_set(bag) for bag in right])
    element_order = elements.argsort()
    postings = np.repeat(np.arange(len(right)), right_sizes)[element_order]
    run_starts, counts = find_runs(elements[element_order])
    elements = elements[element_order[run_starts]]

    def find_element_indices(bag: np.ndarray) -> np.ndarray:
        indices = elements.searchsorted(bag) % len(elements)
        return indices[elements[indices] == bag]

    matches = [find_element_indices(bag_to_set(bag)) for bag in left]
    pair_counts = counts * np.bincount(np.concatenate(matches), minlength=len(elements))
    is_dense = pair_counts >= DENSE_FRACTION * len(left) * len(right)
    dense = np.flatnonzero(is_dense)
    element_to_column = np.cumsum(is_dense) - 1

    columns = [element_to_column[indices[is_dense[indices]]] for indices in matches]
    rows = np.repeat(
        np.arange(len(left)), [len(bag_columns) for bag_columns in columns]
    )
    columns = np.concatenate(columns)
    column_order = columns.argsort()
    rows, columns = rows[column_order], columns[column_order]
    dense_overlaps = np.zeros((len(left), len(right)), np.int32)
    for start in range(0, len(dense), DENSE_COLUMNS):
        chunk = dense[start : start + DENSE_COLUMNS]
        chunk_slice = slice(*columns.searchsorted([start, start + DENSE_COLUMNS]))
        left_matrix = np.zeros((len(left), len(chunk)), np.float32)
        left_matrix[rows[chunk_slice], columns[chunk_slice] - start] = 1
        right_matrix = np.zeros((len(chunk), len(right)), np.float32)
        right_ids = postings[concat_ranges(run_starts[chunk], counts[chunk])]
        right_matrix[np.repeat(np.arange(len(chunk)), counts[chunk]), right_ids] = 1
        dense_overlaps += (left_matrix @ right_matrix).astype(np.int32)

    for bag, indices, overlap in zip(left, matches, dense_overlaps):
        sparse = indices[~is_dense[indices]]
        right_ids = postings[concat_ranges(run_starts[sparse], counts[sparse])]
        overlap = overlap + np.bincount(right_ids, minlength=len(right))
        yield overlap / (len(bag) + right_sizes - overlap)


def bag_to_set(bag: np.ndarray) -> np.ndarray:
    """Convert a sorted bag to a set by numbering duplicates, preserving intersection sizes."""
    return bag + concat_ranges(0, find_runs(bag)[1]).view(np.uint64)
