"""Find and apply tree splits from gradient histograms."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np

from roadstead.models.ensemble import LEAF, Node
from roadstead.models.histograms import PartialStats, GrowingTree, merge_stats
from roadstead.models.losses import GRID_STEPS, Loss, soft_threshold
from roadstead.settings import Trees

# Gains below this threshold are treated as rounding error.
_MIN_SPLIT_GAIN = 1e-9


class SplitCandidate(NamedTuple):
    """A frontier node's best split. If ``last_left_bin`` is None, non-missing values go left."""

    gain: float
    feature_place: int
    last_left_bin: int | None
    missing_left: bool
    sizes: tuple[int, int]


class HistogramSummary(NamedTuple):
    """A model's merged statistics, reduced from full histograms to a few values per node."""

    errors: np.ndarray
    nodes: np.ndarray
    leaf_values: list[float]
    proposals: list[list[SplitCandidate]]


def decide(
    partials: Iterable[tuple[int, PartialStats]], aims: Mapping[int, tuple[Loss, Trees]]
) -> Iterator[tuple[int, HistogramSummary]]:
    """Merge each model's partial statistics and compute its leaf values and best splits."""
    for model, stats in merge_stats(partials):
        (loss, settings), candidates = aims[model], []
        for counts, gradients in zip(stats.counts, stats.gradients):
            histograms = np.stack([counts, gradients.astype(float) / GRID_STEPS])
            candidates.append(
                list(find_best_splits(histograms.transpose(2, 0, 1, 3), settings))
            )
        leaf_values = [loss.leaf_value(summary, settings) for summary in stats.leaves]
        yield model, HistogramSummary(
            stats.errors, stats.nodes, leaf_values, candidates
        )


def find_best_splits(
    histograms: np.ndarray, settings: Trees
) -> Iterator[SplitCandidate]:
    """Yield the highest-gain split of each frontier node, trying missing values on both sides."""
    by_statistic = np.ascontiguousarray(histograms.swapaxes(0, 1))
    missing = by_statistic[..., :1]
    cumulative = by_statistic[..., 1:].cumsum(axis=-1)
    parent = missing + cumulative[..., -1:]
    has_missing = missing[0, :, :, 0] > 0
    gains = np.full((len(histograms), 2, *cumulative.shape[2:]), -np.inf)
    gains[:, 0] = _compute_split_gain(cumulative, parent, settings)
    gains[:, 1][has_missing] = _compute_split_gain(
        cumulative[:, has_missing] + missing[:, has_missing],
        parent[:, has_missing],
        settings,
    )
    best = np.unravel_index(
        gains.reshape(len(gains), -1).argmax(axis=1), gains.shape[1:]
    )
    for node, (side, feature, last_bin) in enumerate(np.transpose(best).tolist()):
        n_left = int(
            cumulative[0, node, feature, last_bin] + side * missing[0, node, feature, 0]
        )
        n_right = int(parent[0, node, 0, 0]) - n_left
        all_non_missing_left = (
            cumulative[0, node, feature, last_bin] == cumulative[0, node, feature, -1]
        )
        # If the node saw no missing values, default them to the larger child.
        missing_left = bool(side) if missing[0, node, feature, 0] else n_left >= n_right
        gain = float(gains[node, side, feature, last_bin])
        last_left_bin = None if all_non_missing_left else last_bin
        yield SplitCandidate(
            gain, feature, last_left_bin, missing_left, (n_left, n_right)
        )


def split_leaves(
    growing_tree: GrowingTree,
    candidates: Sequence[SplitCandidate],
    thresholds: Sequence[np.ndarray],
    settings: Trees,
) -> None:
    """Grow the tree by one level, applying the highest-gain splits first, up to the leaf limit."""
    ranked = sorted(
        zip(growing_tree.tips, candidates, strict=True), key=lambda pair: -pair[1].gain
    )
    growing_tree.tips = []
    for node_id, candidate in ranked:
        if candidate.gain > _MIN_SPLIT_GAIN and _can_add_leaf(growing_tree, settings):
            feature = int(growing_tree.features[candidate.feature_place])
            bin_idx = candidate.last_left_bin
            threshold = (
                math.inf if bin_idx is None else float(thresholds[feature][bin_idx])
            )
            split = Node(feature, threshold, candidate.missing_left)
            _split_node(growing_tree, node_id, split, candidate.sizes, settings)


def update_missing_direction(
    growing_tree: GrowingTree, node_stats: Mapping[int, np.ndarray], settings: Trees
) -> bool:
    """Flip the missing-value direction at the first split it improves, and reset that subtree.

    ``node_stats`` holds ``PartialStats.nodes`` by node ID. Returns whether the tree changed.
    """
    for node_id, node in sorted(growing_tree.tree.items()):
        parent, missing = node_stats[node_id]
        if node.feature == LEAF or not missing[0]:
            continue
        left = node_stats[2 * node_id][0]
        flipped_left = left - missing if node.missing_left else left + missing
        if (
            _compute_split_gain(flipped_left, parent, settings)
            > _compute_split_gain(left, parent, settings) + _MIN_SPLIT_GAIN
        ):
            growing_tree.tree = {
                n: other
                for n, other in growing_tree.tree.items()
                if not _is_descendant(n, node_id)
            }
            child_sizes = int(flipped_left[0]), int(parent[0] - flipped_left[0])
            flipped_split = node._replace(missing_left=not node.missing_left)
            _split_node(growing_tree, node_id, flipped_split, child_sizes, settings)
            return True
    return False


def _compute_split_gain(
    left: np.ndarray, parent: np.ndarray, settings: Trees
) -> np.ndarray:
    """Compute a split's loss reduction from counts and gradient sums stacked on the first axis."""

    def score_node(count: np.ndarray, gradient_sum: np.ndarray) -> np.ndarray:
        return soft_threshold(gradient_sum, settings) ** 2 / (
            np.maximum(count, 1) + settings.reg_lambda
        )

    right = parent - left
    has_min_samples = np.minimum(left[0], right[0]) >= settings.min_child_samples
    return np.where(
        has_min_samples,
        score_node(*left) + score_node(*right) - score_node(*parent),
        -np.inf,
    )


def _split_node(
    growing_tree: GrowingTree,
    node_id: int,
    split: Node,
    child_sizes: Sequence[int],
    settings: Trees,
) -> None:
    growing_tree.tree.update(
        {node_id: split, 2 * node_id: Node(), 2 * node_id + 1: Node()}
    )
    if node_id.bit_length() < settings.max_depth and _can_add_leaf(
        growing_tree, settings
    ):
        splittable = (
            side
            for side in (0, 1)
            if child_sizes[side] >= 2 * settings.min_child_samples
        )
        growing_tree.tips.extend(2 * node_id + side for side in splittable)


def _can_add_leaf(growing_tree: GrowingTree, settings: Trees) -> bool:
    return (len(growing_tree.tree) + 1) // 2 < settings.num_leaves


def _is_descendant(node_id: int, ancestor_id: int) -> bool:
    return (
        node_id > ancestor_id
        and node_id >> node_id.bit_length() - ancestor_id.bit_length() == ancestor_id
    )
