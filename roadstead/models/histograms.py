"""Gradient histograms and other tree-training statistics, aggregated per block of examples."""

from __future__ import annotations

import gc
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import cache
from itertools import islice
from typing import NamedTuple

import numpy as np

from roadstead.models.ensemble import ROOT, Node, Tree, find_leaf_indices
from roadstead.models.losses import GRID_STEPS, Loss, count_and_sum, quantize

_ROWS_PER_BLOCK = 50_000
_COUNT_BITS = _ROWS_PER_BLOCK.bit_length()
# Below this many examples per histogram cell, batching trees costs more than it saves.
_EXAMPLES_PER_CELL = 3

# Spark's Python workers run garbage collection after every task. Freezing once excludes the
# imported modules, which would otherwise add about 25% to the time of every pass.
_freeze_gc_once = cache(gc.freeze)


@dataclass
class GrowingTree:
    """A tree being trained. ``tips`` is its frontier: the leaves that can still be split."""

    features: np.ndarray
    sample_seed: int
    tree: Tree = field(default_factory=lambda: {ROOT: Node()})
    tips: list[int] = field(default_factory=lambda: [ROOT])


class TreeLayout(NamedTuple):
    """Compact form of a ``GrowingTree`` sent to blocks. Nodes are indexed in node ID order.

    Each row of ``splits`` holds the node index, feature, last left bin and ``missing_left``.
    """

    splits: np.ndarray
    tips: list[int]
    features: list[int]
    sample_seed: int


class StatsRequest(NamedTuple):
    """The statistics one model requests from a pass over the data.

    ``recent`` holds the splits and node values of the trees not yet applied to the blocks.
    """

    loss: Loss
    base: float
    recent: Sequence[tuple[np.ndarray, np.ndarray]]
    fits_held_out: bool
    subsample: float
    sums_missing: bool
    growing: Sequence[TreeLayout]
    grown: TreeLayout | None


class PartialStats(NamedTuple):
    """Partial aggregates that can be summed across blocks.

    ``errors`` holds the counts and error sums of the training and held-out examples. Each growing
    tree has ``counts`` and ``gradients`` (in grid steps) indexed by feature, frontier node and bin,
    with missing values in bin 0. For the grown tree, ``nodes`` holds each node's count and gradient
    sum over all examples and, if requested, over those missing its split feature. ``leaves`` holds
    the statistics the loss needs to compute each leaf value.
    """

    errors: np.ndarray
    nodes: np.ndarray
    leaves: np.ndarray
    counts: Sequence[np.ndarray]
    gradients: Sequence[np.ndarray]

    def plus(self, other: PartialStats) -> PartialStats:
        """Return the element-wise sum of two partial aggregates."""
        histograms = (
            [np.add(*pair, dtype=np.int64) for pair in zip(left, right)]
            for left, right in zip(self[3:], other[3:])
        )
        return PartialStats(*map(np.add, self[:3], other[:3]), *histograms)

    def narrow(self) -> PartialStats:
        """Downcast the histograms to the smallest lossless dtypes to reduce shuffle size."""
        counts = [hist.astype(np.min_scalar_type(hist.max())) for hist in self.counts]
        sums = [
            hist.astype(np.min_scalar_type(~np.abs(hist).max()))
            for hist in self.gradients
        ]
        return self._replace(counts=counts, gradients=sums)


def merge_stats(
    partials: Iterable[tuple[int, PartialStats]],
) -> Iterable[tuple[int, PartialStats]]:
    """Sum the partial statistics by model."""
    _freeze_gc_once()
    totals = {}
    for model, stats in partials:
        totals[model] = totals[model].plus(stats) if model in totals else stats
    return totals.items()


def answer_all(
    blocks: Iterable[Block], questions: Mapping[int, StatsRequest]
) -> Iterator[tuple[int, PartialStats]]:
    """Compute each model's requested statistics over the blocks of one task."""
    requested = (block for block in blocks if block.model in questions)
    partials = (
        (block.model, block.answer(questions[block.model])) for block in requested
    )
    return ((model, total.narrow()) for model, total in merge_stats(partials))


@dataclass(frozen=True)
class Block:
    """Binned examples, held-out rows last, with a model's outputs as of the last ``advance``."""

    model: int
    bins: np.ndarray
    n_bins: int
    has_missing: list[bool]
    labels: np.ndarray
    n_train: int
    draws: np.ndarray
    outputs: np.ndarray | None = None

    @classmethod
    def pack(
        cls, model: int, rows: Iterator[tuple], thresholds: Sequence[np.ndarray]
    ) -> Iterator[Block]:
        """Bin ``TrainingData`` rows and pack them into blocks of bounded size."""
        n_bins = 2 + max(map(len, thresholds))
        rows = ((np.array(features, np.float32), *rest) for features, *rest in rows)
        while batch := sorted(islice(rows, _ROWS_PER_BLOCK), key=lambda row: row[2]):
            features, labels, held_out, hashes = map(np.array, zip(*batch))
            bins = np.empty(features.T.shape, np.uint8)
            for feature_bins, edges, values in zip(bins, thresholds, features.T):
                feature_bins[:] = np.where(
                    np.isnan(values), 0, 1 + np.searchsorted(edges, values)
                )
            has_missing = (~bins.all(axis=1)).tolist()
            n_train = int((~held_out).sum())
            yield cls(
                model,
                bins,
                n_bins,
                has_missing,
                labels,
                n_train,
                hashes.view(np.uint64),
            )

    def advance(self, questions: Mapping[int, StatsRequest]) -> Block:
        """Return a copy of this block with its model's recent trees added to the outputs."""
        return replace(self, outputs=self._outputs(questions[self.model]))

    def answer(self, request: StatsRequest) -> PartialStats:
        """Compute the requested statistics for this block."""
        loss = request.loss
        residuals = self.labels - self._outputs(request)
        errors_by_split = np.split(quantize(loss.error(residuals)), [self.n_train])
        errors = np.array([[len(subset), subset.sum()] for subset in errors_by_split]).T

        residuals = residuals if request.fits_held_out else residuals[: self.n_train]
        gradients = quantize(loss.gradient(residuals))
        hashes = self.draws[: len(residuals)]

        def route_and_sample(tree: TreeLayout) -> tuple[np.ndarray, np.ndarray]:
            """Return each example's leaf and the tree's subsample mask, based on key hashes."""
            sampled = (
                hashes * np.uint64(tree.sample_seed | 1) >> 32
                < request.subsample * 2**32
            )
            return self._places(tree.splits, len(hashes)), sampled

        assignments = [
            _assign_frontier_nodes(tree, *route_and_sample(tree))
            for tree in request.growing
        ]
        histograms = self._histograms(
            request.growing, assignments, _pack_gradients_with_count(gradients)
        )
        counts = [packed & (2**_COUNT_BITS - 1) for packed in histograms]
        sums = [packed >> _COUNT_BITS for packed in histograms]

        nodes = leaves = np.zeros(0)
        if request.grown:
            (node_indices, sampled), splits = (
                route_and_sample(request.grown),
                request.grown.splits,
            )
            nodes = self._nodes(
                splits, node_indices, sampled, gradients, request.sums_missing
            )
            is_leaf = np.ones(len(nodes), bool)
            is_leaf[splits[:, 0]] = False
            leaf_indices = (is_leaf.cumsum() - 1).take(node_indices[sampled])
            leaves = loss.summarize_leaves(
                leaf_indices, residuals[sampled], len(splits) + 1
            )
        return PartialStats(errors, nodes, leaves, counts, sums)

    def _outputs(self, request: StatsRequest) -> np.ndarray:
        outputs = (
            np.full(len(self.labels), request.base)
            if self.outputs is None
            else self.outputs
        )
        for splits, values in request.recent:
            outputs = outputs + values.take(self._places(splits, len(outputs)))
        return outputs

    def _places(self, splits: np.ndarray, n_rows: int) -> np.ndarray:
        bins = list(self.bins[:, :n_rows])

        def goes_right(
            feature: int, last_left_bin: int, missing_left: int
        ) -> np.ndarray:
            if missing_left or not self.has_missing[feature]:
                return bins[feature] > last_left_bin
            # Subtracting 1 wraps bin 0 to 255 in uint8, which sends missing values right.
            return bins[feature] - 1 >= last_left_bin

        return find_leaf_indices(splits.tolist(), goes_right, n_rows)

    def _histograms(
        self,
        trees: Sequence[TreeLayout],
        assignments: Sequence[np.ndarray],
        weights: np.ndarray,
    ) -> list[np.ndarray]:
        """Sum ``weights`` by feature, frontier node and bin for each tree."""
        shapes = [(len(self.bins), len(tree.tips), self.n_bins) for tree in trees]
        histograms = [np.empty(shape, np.int64) for shape in shapes]
        max_groups = len(weights) // (_EXAMPLES_PER_CELL * self.n_bins)
        for groups, group_nodes_by_tree in _batch_trees(trees, assignments, max_groups):
            memberships = {
                i: np.equal.outer(range(len(trees[i].tips)), group_nodes).astype(
                    weights.dtype
                )
                for i, group_nodes in group_nodes_by_tree.items()
            }
            size = max(map(len, group_nodes_by_tree.values())) * self.n_bins
            offsets = (groups * self.n_bins).astype(np.min_scalar_type(size))
            for feature in {
                feature for i in memberships for feature in trees[i].features
            }:
                sums = _sum_cells(
                    offsets + self.bins[feature, : len(offsets)], weights, size
                )
                for i, membership in memberships.items():
                    if feature in trees[i].features:
                        histograms[i][feature] = membership @ sums.reshape(
                            -1, self.n_bins
                        )
        return [hist[tree.features] for hist, tree in zip(histograms, trees)]

    def _nodes(
        self,
        splits: np.ndarray,
        node_indices: np.ndarray,
        sampled: np.ndarray,
        gradients: np.ndarray,
        include_missing_sums: bool,
    ) -> np.ndarray:
        n_nodes = 2 * len(splits) + 1
        split_features = set(splits[:, 1].tolist()) if include_missing_sums else ()
        features_with_missing = [
            feature for feature in split_features if self.has_missing[feature]
        ]
        masks = [
            sampled,
            *((self.bins[features_with_missing, : len(node_indices)] == 0) & sampled),
        ]
        sums = np.empty((n_nodes, len(masks), 2))
        for mask_idx, rows in enumerate(map(np.flatnonzero, masks)):
            sums[:, mask_idx] = count_and_sum(
                node_indices[rows], gradients[rows], n_nodes
            )
        missing_sums = np.zeros((n_nodes, 2))
        for split_idx, (node_idx, feature, *_) in reversed(
            list(enumerate(splits.tolist()))
        ):
            sums[node_idx] = sums[2 * split_idx + 1] + sums[2 * split_idx + 2]
            if feature in features_with_missing:
                missing_sums[node_idx] = sums[
                    node_idx, 1 + features_with_missing.index(feature)
                ]
        return (
            np.stack([sums[:, 0], missing_sums], axis=1)
            if include_missing_sums
            else sums
        )


def _assign_frontier_nodes(
    tree: TreeLayout, node_indices: np.ndarray, sampled: np.ndarray
) -> np.ndarray:
    """Map examples to frontier indices. Unused ones get a sentinel, as filtering is slower."""
    sentinel = len(tree.tips)
    node_to_frontier = np.full(2 * len(tree.splits) + 1, sentinel)
    node_to_frontier[tree.tips] = np.arange(sentinel)
    return np.where(sampled, node_to_frontier.take(node_indices), sentinel)


def _batch_trees(
    trees: Sequence[TreeLayout], assignments: Sequence[np.ndarray], max_groups: int
) -> Iterator[tuple[np.ndarray, dict[int, np.ndarray]]]:
    """Batch trees for a shared scan while they divide the examples into at most ``max_groups``.

    For each batch, yield every example's group and, by tree index, every group's frontier node.
    """
    groups, group_nodes_by_tree = None, {}
    for tree_idx in sorted(range(len(trees)), key=lambda i: len(trees[i].tips)):
        width = len(trees[tree_idx].tips) + 1
        if group_nodes_by_tree:
            pair_ids = groups * width + assignments[tree_idx]
            is_present = np.bincount(pair_ids) > 0
            if is_present.sum() <= max_groups:
                parents, group_nodes = np.divmod(np.flatnonzero(is_present), width)
                remapped = {
                    i: nodes.take(parents) for i, nodes in group_nodes_by_tree.items()
                }
                groups, group_nodes_by_tree = (is_present.cumsum() - 1).take(
                    pair_ids
                ), {**remapped, tree_idx: group_nodes}
                continue
            yield groups, group_nodes_by_tree
        groups, group_nodes_by_tree = assignments[tree_idx], {
            tree_idx: np.arange(width)
        }
    if group_nodes_by_tree:
        yield groups, group_nodes_by_tree


def _sum_cells(cells: np.ndarray, weights: np.ndarray, size: int) -> np.ndarray:
    if weights.dtype != np.int64:
        return np.bincount(cells, weights, size)
    sums = np.zeros(size, np.int64)
    np.add.at(sums, cells, weights)
    return sums


def _pack_gradients_with_count(gradients: np.ndarray) -> np.ndarray:
    """Bit-pack each gradient (in grid steps) above a count of 1, so one sum gives both totals.

    Floats are faster to sum, so they are used unless a sum could exceed their 53-bit precision.
    """
    packed = ((gradients * GRID_STEPS).astype(np.int64) << _COUNT_BITS) + 1
    return packed.astype(float) if np.abs(packed).sum() < 2**53 else packed
