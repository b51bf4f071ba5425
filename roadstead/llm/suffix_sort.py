"""Sparse suffix sorting using polynomial hashes instead of bytewise comparisons."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from itertools import count

import numpy as np

from roadstead.llm.arrays import batch_binary_search, run_start_mask

# A prime small enough that a difference of two products of residues fits in 64 bits.
MODULUS = 2**31 - 1
_FIRST_BASE = 1_103_515_245


class HashedSuffixes:
    """Substrings ``data[start:stop]`` with polynomial hashes for O(log n) comparisons."""

    def __init__(
        self, data: bytes, starts: np.ndarray, stops: np.ndarray, base: int
    ) -> None:
        self.data = data
        self.starts = starts
        self.lengths = stops - starts
        self.codes = np.frombuffer(data + b"\0", np.uint8)
        powers = np.ones(1, np.int64)
        while remaining := len(self.codes) - len(powers):
            powers = np.append(
                powers, powers[:remaining] * pow(base, len(powers), MODULUS) % MODULUS
            )
        self.scales = powers[starts]
        self.prefix_hashes = np.append(
            0, np.cumsum(powers * self.codes % MODULUS) % MODULUS
        )

    def common_extension(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Binary-search the longest common prefix (LCP) length of each pair, in bytes.

        A hash collision can overestimate the length.
        """
        hashes = self.prefix_hashes
        left_starts = self.starts[left]
        right_starts = self.starts[right]
        left_start_hash = hashes[left_starts]
        right_start_hash = hashes[right_starts]
        left_scale = self.scales[left]
        right_scale = self.scales[right]
        max_lcp = np.minimum(self.lengths[left], self.lengths[right])
        lcp = np.zeros_like(max_lcp)
        for bit in reversed(range(int(max_lcp.max(initial=0)).bit_length())):
            candidate = np.minimum(lcp + (1 << bit), max_lcp)
            left_hash = (
                hashes[left_starts + candidate] - left_start_hash
            ) * right_scale
            right_hash = (
                hashes[right_starts + candidate] - right_start_hash
            ) * left_scale
            lcp = np.where((left_hash - right_hash) % MODULUS == 0, candidate, lcp)
        return lcp

    def in_order(
        self, left: np.ndarray, right: np.ndarray, lcp: np.ndarray
    ) -> np.ndarray:
        """Return a mask of pairs where left <= right lexicographically, given their LCP lengths."""
        left_next, right_next = (
            (lcp < self.lengths[side])
            * (1 + self.codes[self.starts[side] + lcp].astype(int))
            for side in (left, right)
        )
        return left_next <= right_next

    def merge_sort(self, group_positions: np.ndarray) -> np.ndarray:
        """Return the indices that sort each group, using bottom-up merge sort.

        ``group_positions`` holds each string's zero-based position within its group.
        """
        order = np.arange(len(group_positions))
        for level in range(int(group_positions.max(initial=0)).bit_length()):
            order = self._merge(order, group_positions, 1 << level)
        return order

    def _merge(
        self, order: np.ndarray, group_positions: np.ndarray, width: int
    ) -> np.ndarray:
        """Merge all pairs of sorted runs in one vectorized pass.

        Binary-search the insertion point of each right-run string in the left run, then fill the
        remaining slots with the left-run strings.
        """
        in_right_run = group_positions & width > 0
        right_ids = order[in_right_run]
        rank = group_positions[in_right_run] % width
        run_starts = np.flatnonzero(in_right_run) - rank

        def sorts_after(search_ids: np.ndarray, mid: np.ndarray) -> np.ndarray:
            pair = order[mid], right_ids[search_ids]
            return self.in_order(*pair, self.common_extension(*pair))

        # Keep insertion points non-decreasing, or a hash collision could cause strings to be lost.
        insert_at = np.maximum.accumulate(
            batch_binary_search(run_starts - width, run_starts, sorts_after)
        )
        merged = np.full_like(order, -1)
        merged[insert_at + rank] = right_ids
        merged[merged < 0] = order[~in_right_run]
        return merged

    def confirms(self, left: np.ndarray, right: np.ndarray, lcp: np.ndarray) -> bool:
        """Verify the common prefix and sort order of every pair against the raw bytes."""
        spans = zip(
            self.starts[left].tolist(), self.starts[right].tolist(), lcp.tolist()
        )
        prefixes_match = all(
            self.data[a : a + n] == self.data[b : b + n] for a, b, n in spans
        )
        return prefixes_match and bool(self.in_order(left, right, lcp).all())


@dataclass(frozen=True)
class SuffixOrder:
    """Per-group sort order and its LCP array, ``shared``, which is -1 at each group start."""

    order: np.ndarray
    shared: np.ndarray

    @classmethod
    def of(
        cls,
        data: bytes,
        starts: np.ndarray,
        stops: np.ndarray,
        groups: np.ndarray,
        bases: Iterable[int] | None = None,
    ) -> SuffixOrder:
        """Sort the strings ``data[start:stop]`` within runs of equal ``groups``.

        The result is exact: adjacent strings are verified byte by byte, and the sort is retried
        with the next value in ``bases`` if a hash collision corrupted it.
        """
        indices = np.arange(len(starts))
        group_positions = indices - np.maximum.accumulate(
            indices * run_start_mask(groups)
        )
        non_first = np.flatnonzero(group_positions)
        for base in bases or count(_FIRST_BASE):
            suffixes = HashedSuffixes(data, starts, stops, base)
            order = suffixes.merge_sort(group_positions)
            lcp = np.full(len(starts), -1)
            adjacent_pairs = order[non_first - 1], order[non_first]
            lcp[non_first] = suffixes.common_extension(*adjacent_pairs)
            if suffixes.confirms(*adjacent_pairs, lcp[non_first]):
                return cls(order, lcp)
        raise ValueError("the hashes collide under every given base")


def longest_matches(
    data: bytes,
    starts: np.ndarray,
    anchors: np.ndarray,
    stops: np.ndarray,
    groups: np.ndarray,
    min_length: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the maximum backward and forward match lengths from each string's anchor.

    A match is a common substring of at least ``min_length`` bytes between two strings in the same
    group, aligned at their anchors. Both lengths are 0 for a string with no match.

    Sort both the suffixes starting at the anchors and the reversed prefixes ending there. Strings
    with a common forward prefix form an LCP interval in the forward order. Within an interval, a
    string's longest backward match is with a neighbor in the backward order, so only those pairs
    are compared. Intervals are split at their minimum LCP until none remain.
    """
    forward = SuffixOrder.of(data, anchors, stops, groups)
    backward = SuffixOrder.of(
        data[::-1], len(data) - anchors, len(data) - starts, groups
    )
    backward_rank = np.argsort(backward.order)
    range_min = _build_sparse_table(backward.shared)
    backward_lengths, forward_lengths = np.zeros((2, len(anchors)), np.int64)

    string_ids, lcp = forward.order, forward.shared
    while (lcp >= 0).any():
        has_neighbor = (lcp >= 0) | np.append(lcp[1:] >= 0, False)
        string_ids = string_ids[has_neighbor]
        lcp = lcp[has_neighbor]
        is_start = lcp < 0
        non_first = np.flatnonzero(lcp >= 0)
        interval_ids = np.cumsum(is_start) - 1
        min_lcp = np.minimum.reduceat(
            np.where(is_start, len(data), lcp), np.flatnonzero(is_start)
        )
        min_lcp = min_lcp[interval_ids]

        sorted_ids = string_ids[np.lexsort((backward_rank[string_ids], interval_ids))]
        pairs = np.stack([sorted_ids[non_first - 1], sorted_ids[non_first]])
        low, high = backward_rank[pairs] + 1
        level = np.log2(high - low).astype(int)
        backward_lcp = np.minimum(
            range_min[level, low], range_min[level, high - (1 << level)]
        )
        is_match = backward_lcp + min_lcp[non_first] >= min_length
        for side in pairs[:, is_match]:
            backward_lengths[side] = np.maximum(
                backward_lengths[side], backward_lcp[is_match]
            )
            forward_lengths[side] = min_lcp[non_first][is_match]
        lcp = np.where(lcp == min_lcp, -1, lcp)
    return backward_lengths, forward_lengths


def _build_sparse_table(values: np.ndarray) -> np.ndarray:
    """Build a range-minimum table where entry ``[n, i]`` is ``min(values[i : i + 2 ** n])``."""
    rows = [values]
    for level in range(len(values).bit_length() - 1):
        rows.append(np.minimum(rows[-1], np.roll(rows[-1], -(1 << level))))
    return np.stack(rows)
