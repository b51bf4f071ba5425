"""Word-level suffix array for matching test-set suffixes against one shard of texts."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np

from roadstead.llm.arrays import (
    batch_binary_search,
    run_start_mask,
    sizes_to_parent_indices,
    concat_ranges,
)

# Terminates every suffix and never matches. Word IDs start at 1.
SENTINEL = 0


@dataclass(frozen=True)
class PhraseMatches:
    """Distinct phrases of ``length`` words that occur in both the test and training texts.

    Each side stores start positions and the phrase ID at each position.
    """

    length: int
    test_positions: np.ndarray
    test_phrases: np.ndarray
    positions: np.ndarray
    phrases: np.ndarray


def suffix_lengths(words: np.ndarray) -> np.ndarray:
    """Return the suffix length at each position. ``words`` must end with ``SENTINEL``."""
    sentinels = np.flatnonzero(words == SENTINEL)
    return np.repeat(sentinels, np.diff(sentinels, prepend=-1)) - np.arange(len(words))


@dataclass(frozen=True)
class SuffixArray:
    """Positions of all non-sentinel words, sorted by suffix."""

    words: np.ndarray
    positions: np.ndarray

    @classmethod
    def of(cls, words: np.ndarray) -> SuffixArray:
        """Build the suffix array by prefix doubling, re-sorting only tied suffixes each round."""
        lengths = suffix_lengths(words)
        positions = np.flatnonzero(words)
        ranks = np.zeros(len(words), np.int64)
        slots = np.arange(len(positions))
        keys = words[positions]
        prefix_len = 1
        while len(slots):
            order = np.argsort(keys)
            positions[slots] = tied = positions[slots][order]
            is_start = run_start_mask(keys[order])
            ranks[tied] = np.maximum.accumulate(slots * is_start) + 1
            unresolved = ~(is_start & np.append(is_start[1:], True)) & (
                lengths[tied] >= prefix_len
            )
            slots, tied = slots[unresolved], tied[unresolved]
            keys = ranks[tied] << 32 | ranks[tied + prefix_len]
            prefix_len *= 2
        return cls(words, positions)

    def search(self, test_words: np.ndarray) -> Iterator[PhraseMatches]:
        """Binary-search all test suffixes, extending matches word by word until none remain."""
        test_positions = np.flatnonzero(test_words)
        phrase_ids = np.zeros(len(test_positions), np.int64)
        low = np.array([0])
        high = np.array([len(self.positions)])
        for depth in count():
            phrase_keys = phrase_ids << 32 | test_words[test_positions + depth]
            phrase_keys, phrase_ids = np.unique(phrase_keys, return_inverse=True)
            prefix_ids, word_ids = np.divmod(phrase_keys, 1 << 32)
            low = self._first_with(word_ids, depth, low[prefix_ids], high[prefix_ids])
            high = self._first_with(
                word_ids + (word_ids != SENTINEL), depth, low, high[prefix_ids]
            )

            has_match = (low < high)[phrase_ids]
            test_positions = test_positions[has_match]
            phrase_ids = phrase_ids[has_match]
            if not len(test_positions):
                return
            positions = self.positions[concat_ranges(low, high)]
            yield PhraseMatches(
                depth + 1,
                test_positions,
                phrase_ids,
                positions,
                sizes_to_parent_indices(high - low),
            )

    def _first_with(
        self, word_ids: np.ndarray, depth: int, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        """Return the lower bound of each word ID in its range, comparing suffixes at ``depth``."""
        return batch_binary_search(
            low,
            high,
            lambda i, mid: self.words[self.positions[mid] + depth] < word_ids[i],
        )
