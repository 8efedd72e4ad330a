"""Suffix array construction by grouping, without recursion or renaming (GSACA; Baier, 2016).

Phase one groups suffixes by their longest Lyndon prefix, which extends to the next smaller suffix.
Phase two sorts each group by those next smaller suffixes. Each phase visits every suffix once.
Adjacent groups that do not depend on each other are processed as a batch, which allows the work
to be vectorized with NumPy.
"""

from collections.abc import Sequence

import numpy as np

from listenhouse.llm.arrays import concat_ranges, find_runs


def suffix_array(texts: Sequence[bytes]) -> np.ndarray:
    """Return the start offsets of all suffixes of `texts`, in lexicographic suffix order.

    Offsets refer to the concatenated texts with one separator after each, as in `b" ".join(texts)`.
    A suffix stops at the end of its own text, and ties are broken by input order.
    """
    groups = _SuffixGroups(texts)
    groups.grow_to_lyndon_prefixes()
    groups.order_members()
    return groups.order[groups.separators :] - 1


class _SuffixGroups:
    """Ordered groups of suffixes, where the members of each group share a prefix.

    A group occupies consecutive slots of `order` and is identified by its first slot. For each
    position, `end` is the end offset of its group's prefix, and `previous` is the nearest
    unprocessed position to its left. By the time a position is processed, `previous` points to
    its previous smaller suffix.
    """

    def __init__(self, texts: Sequence[bytes]):
        symbols = np.frombuffer(b" ".join([b"", *texts, b""]), np.uint8) + np.uint16(1)
        symbols[np.cumsum([0, *(len(text) + 1 for text in texts)])] = 0
        positions = np.arange(len(symbols), dtype=np.int32)
        counts = np.bincount(symbols)

        self.separators = len(texts) + 1
        self.order = np.argsort(symbols, kind="stable")
        self.slot = np.empty_like(positions)
        self.slot[self.order] = positions
        self.group = (np.cumsum(counts) - counts).astype(np.int32)[symbols]
        self.group[self.order[: self.separators]] = positions[: self.separators]
        self.size = np.bincount(self.group, minlength=len(symbols)).astype(np.int32)
        self.previous = positions - 1
        self.end = positions + 1

    def grow_to_lyndon_prefixes(self) -> None:
        """Append each prefix to that of its previous smaller suffix, in descending group order."""
        stop = len(self.order)
        while stop > self.separators:
            start = self._lowest_complete(stop)
            parents = self.previous[self.order[start:stop]].astype(np.intp)
            parents = parents[self.group[parents] < start]
            children = self.end[parents].astype(np.intp)
            while parents.size:
                self._split_off(parents, self.group[children])
                children = self.end[children].astype(np.intp)
                self.end[parents], self.previous[children] = children, parents
                can_extend = self.group[children] >= start
                parents = parents[can_extend]
                children = children[can_extend]
            stop = start

    def order_members(self) -> None:
        """Sort each group's members by the suffix after their prefix, in ascending group order."""
        # A prefix may repeat. Sort by ascending repeat count, then by the suffix after the repeats.
        self.end[self.order[: self.separators]] = 0
        rank, next_suffix = self.group.copy(), self.end
        repeating = (self.group[next_suffix] == self.group).nonzero()[0][1:]
        while repeating.size:
            successors = next_suffix[repeating]
            rank[repeating] += rank[successors] - self.group[successors] + 1
            next_suffix[repeating] = next_suffix[successors]
            repeating = repeating[
                self.group[next_suffix[repeating]] == self.group[repeating]
            ]

        rank = rank[self.order]
        next_suffix = next_suffix[self.order]
        max_dependency = np.maximum.accumulate(self.group[next_suffix])
        start = self.separators
        while start < len(self.order):
            first_blocked = max_dependency.searchsorted(np.int32(start))
            stop = (
                self.group[self.order[first_blocked]]
                if first_blocked < len(max_dependency)
                else first_blocked
            )
            keys = rank[start:stop].astype(np.int64) << 32 | self.slot.take(
                next_suffix[start:stop]
            )
            members = self.order[start:stop] = self.order[start:stop][keys.argsort()]
            self.slot[members] = np.arange(start, stop)
            start = stop

    def _lowest_complete(self, stop: int) -> int:
        """Return the lowest slot such that all prefixes from it up to `stop` are complete.

        A prefix is complete if it is not followed by a higher one and so cannot be extended.
        """
        scan_size = 512
        while stop > self.separators:
            members = self.order[max(stop - scan_size, self.separators) : stop]
            member_groups = self.group[members]
            incomplete_groups = member_groups[
                self.group.take(self.end[members]) > member_groups
            ]
            if incomplete_groups.size:
                return int(incomplete_groups[-1] + self.size[incomplete_groups[-1]])
            stop, scan_size = stop - scan_size, scan_size * 2
        return self.separators

    def _split_off(self, members: np.ndarray, appended_groups: np.ndarray) -> None:
        """Move `members` to the end of their groups, forming one new group per appended prefix."""
        keys = self.group[members].astype(np.int64) << 32 | appended_groups
        sort_indices = keys.argsort()
        members = members[sort_indices]
        keys = keys[sort_indices]
        run_starts, moved_counts = find_runs(keys >> 32)
        old_groups = keys[run_starts] >> 32
        remaining_counts = self.size[old_groups] = self.size[old_groups] - moved_counts
        sources = self.slot[members]
        targets = concat_ranges(old_groups + remaining_counts, moved_counts)
        boundaries = (old_groups + remaining_counts).repeat(moved_counts)

        run_starts, sizes = find_runs(keys)
        self.size[targets[run_starts]] = sizes
        self.group[members] = targets[run_starts].repeat(sizes)

        displaced = self.order[targets]
        displaced = displaced[self.group[displaced] < boundaries]
        free_slots = sources[sources < boundaries]
        self.order[free_slots], self.slot[displaced] = displaced, free_slots
        self.order[targets], self.slot[members] = members, targets
