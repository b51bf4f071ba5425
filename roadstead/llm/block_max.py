"""Inverted index for exact top-k dot product search with block-max pruning."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from roadstead.llm.arrays import run_start_mask, concat_ranges

# Number of blocks scored in the first round of a search, and the growth factor for later rounds.
_INITIAL_BLOCKS = 8


@dataclass(frozen=True)
class BlockMaxIndex:
    """Posting lists for sparse vectors with positive weights, sorted by term and then vector id.

    Consecutive vectors form blocks. A segment holds one term's postings within one block and stores
    their maximum weight, which bounds the term's contribution to any vector's score in that block.
    """

    block_size: int
    first_segment: np.ndarray
    segment_block: np.ndarray
    segment_max: np.ndarray
    first_posting: np.ndarray
    posting_place: np.ndarray
    posting_weight: np.ndarray

    @classmethod
    def of(
        cls,
        vector_ids: np.ndarray,
        terms: np.ndarray,
        weights: np.ndarray,
        n_terms: int,
        block_size: int = 64,
    ) -> BlockMaxIndex:
        """Build an index from postings. Pruning works best when similar vectors have nearby ids."""
        order = np.lexsort((vector_ids, terms))
        terms, weights = terms[order], weights[order]
        blocks, offsets_in_block = np.divmod(vector_ids[order], block_size)
        segment_starts = np.flatnonzero(run_start_mask(terms) | run_start_mask(blocks))
        return cls(
            block_size,
            first_segment=np.searchsorted(
                terms[segment_starts], np.arange(n_terms + 1)
            ),
            segment_block=blocks[segment_starts],
            segment_max=np.maximum.reduceat(weights, segment_starts),
            first_posting=np.append(segment_starts, len(terms)),
            posting_place=offsets_in_block.astype(np.int32),
            posting_weight=weights,
        )

    def top(
        self, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of the top ``k`` vectors by dot product.

        Only positive scores are returned. Ties are broken by lowest id.
        """
        starts = self.first_segment[terms]
        stops = self.first_segment[terms + 1]
        segments = concat_ranges(starts, stops)
        query_weights = np.repeat(weights, stops - starts)
        blocks = self.segment_block[segments]
        upper_bounds = np.bincount(blocks, query_weights * self.segment_max[segments])
        pending_blocks = np.argsort(-upper_bounds)[: np.count_nonzero(upper_bounds)]

        top_ids = np.empty(0, np.int64)
        top_scores = np.empty(0)
        batch_size = _INITIAL_BLOCKS
        while len(pending_blocks):
            batch = pending_blocks[:batch_size]
            pending_blocks = pending_blocks[batch_size:]
            block_to_row = np.full(len(upper_bounds), -1)
            block_to_row[batch] = np.arange(len(batch))
            rows = block_to_row[blocks]
            scores = self._sums(
                segments[rows >= 0], query_weights[rows >= 0], rows[rows >= 0]
            )

            threshold = np.partition(scores, -k)[-k] if len(scores) > k else 0
            hits = np.flatnonzero((scores >= threshold) & (scores > 0))
            hit_ids = (
                batch[hits // self.block_size] * self.block_size
                + hits % self.block_size
            )
            top_ids = np.append(top_ids, hit_ids)
            top_scores = np.append(top_scores, scores[hits])
            top_indices = np.lexsort((top_ids, -top_scores))[:k]
            top_ids = top_ids[top_indices]
            top_scores = top_scores[top_indices]
            if len(top_ids) == k:
                pending_blocks = pending_blocks[
                    upper_bounds[pending_blocks] >= top_scores[-1]
                ]
            batch_size *= _INITIAL_BLOCKS
        return top_ids, top_scores

    def _sums(
        self, segments: np.ndarray, query_weights: np.ndarray, rows: np.ndarray
    ) -> np.ndarray:
        """Sum the segments' weighted postings into a flattened score matrix, one row per block."""
        starts = self.first_posting[segments]
        stops = self.first_posting[segments + 1]
        postings = concat_ranges(starts, stops)
        sizes = stops - starts
        flat_indices = (
            np.repeat(rows * self.block_size, sizes) + self.posting_place[postings]
        )
        return np.bincount(
            flat_indices,
            np.repeat(query_weights, sizes) * self.posting_weight[postings],
        )
