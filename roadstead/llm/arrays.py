"""NumPy helpers for ragged arrays: many short sequences stored in one flat array."""

from __future__ import annotations

from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each sequence, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def sizes_to_parent_indices(sizes: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each element belongs to."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, stop)`` for each pair of bounds."""
    end_offsets = np.cumsum(stops - starts)
    shifts = np.repeat(stops - end_offsets, stops - starts)
    return shifts + np.arange(len(shifts))


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values.

    Avoids ``np.unique``, which uses hashing and is several times slower on large integer arrays.
    """
    values = np.sort(values)
    return values[run_start_mask(values)]


def chunk_slices(sizes: np.ndarray, target_size: int) -> list[slice]:
    """Split items into contiguous chunks that exceed ``target_size`` by at most their last item."""
    chunk_starts = np.flatnonzero(
        run_start_mask(sizes_to_offsets(sizes)[:-1] // target_size)
    )
    return [slice(*bounds) for bounds in pairwise([*chunk_starts.tolist(), len(sizes)])]


def batch_binary_search(
    low: np.ndarray,
    high: np.ndarray,
    is_target_after: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Run vectorized binary searches and return the leftmost insertion point of each target.

    ``is_target_after`` takes the indices of the active searches and their midpoints, and returns
    whether each target comes after its midpoint.
    """
    low, high = low.copy(), high.copy()
    active = np.flatnonzero(low < high)
    while len(active):
        mid = (low[active] + high[active]) // 2
        go_right = is_target_after(active, mid)
        low[active[go_right]] = mid[go_right] + 1
        high[active[~go_right]] = mid[~go_right]
        active = active[low[active] < high[active]]
    return low


def to_list_array(
    parent_indices: np.ndarray, values: np.ndarray | pa.Array, n_lists: int
) -> pa.ListArray:
    """Group values into ``n_lists`` Arrow lists. The input must be sorted by parent index."""
    return pa.ListArray.from_arrays(
        np.searchsorted(parent_indices, np.arange(n_lists + 1)), values
    )
