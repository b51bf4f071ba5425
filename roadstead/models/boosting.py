"""Distributed gradient-boosted tree training with early stopping.

MLlib's boosting lacks pinball loss, early-stopping patience, leaf regularization and missing value
support, does not shrink its first tree, and samples by row position. Here, tasks build partial
histograms, a shuffle merges them per model, and only the resulting splits and leaf values are
collected. The sums are exact, so a model does not depend on how the data is partitioned.

Each pass grows a tree by one level. Trees are pipelined, with the next few started before the
current one finishes, so training takes about one pass per tree instead of one per level. Splits
are therefore chosen on slightly stale residuals, bounded by ``max_lag``. Leaf values are always
computed last, from the exact residuals of all earlier trees, so a fit cannot overshoot.
"""

from __future__ import annotations

import logging
import math
import pickle
from collections import deque
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import replace
from functools import cache, partial
from itertools import count, groupby, islice

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel

from roadstead.models.encoding import to_feature_matrix
from roadstead.models.ensemble import LEAF, Ensemble, PackedTree
from roadstead.models.examples import TrainingData
from roadstead.models.histograms import (
    Block,
    TreeLayout,
    StatsRequest,
    GrowingTree,
    answer_all,
)
from roadstead.models.losses import Loss, SquaredLoss
from roadstead.models.splitting import (
    HistogramSummary,
    update_missing_direction,
    decide,
    split_leaves,
)
from roadstead.runtime import run_concurrently, distribute_package
from roadstead.settings import DEFAULTS, Settings, Trees

log = logging.getLogger(__name__)

# Every task emits full histograms, so below this size the overhead outweighs the parallelism.
MIN_EXAMPLES_PER_TASK = 8192
MAX_EXAMPLES_PER_TASK = 1_000_000

_MODELS_PER_PASS = 8
_PASSES_PER_ADVANCE = 5
_PASSES_PER_CHECKPOINT = 5 * _PASSES_PER_ADVANCE


class Booster:
    """Training state of one model. ``train_errors`` and ``validation_errors`` start at 0 trees.

    By default, it fits the training split and stops after ``patience`` trees without improvement
    in validation error. With ``count_from``, it fits all examples using that booster's best tree
    count. If ``keeps_trees`` is false, it only selects a tree count and produces no model.
    """

    def __init__(
        self,
        data: TrainingData,
        loss: Loss,
        settings: Trees,
        count_from: Booster | None = None,
        keeps_trees: bool = True,
    ) -> None:
        self.data = data
        self.loss = loss
        self.settings = settings
        self.count_from = count_from
        self.base = loss.best_constant(
            data.rows if count_from else data.rows.filter("NOT held_out")
        )
        self.trees: list[PackedTree] = []
        self.train_errors: list[float] = []
        self.validation_errors: list[float] = []
        self.applied_trees = 0
        self._keeps_trees = keeps_trees
        self._lowest_at = loss.fewest_trees
        self._saplings: deque[GrowingTree] = deque()
        self._binned_trees: list[tuple[np.ndarray, np.ndarray]] = []
        self._last_left_bins = [
            {
                threshold: bin_no
                for bin_no, threshold in enumerate([*edges.tolist(), math.inf], 1)
            }
            for edges in data.thresholds
        ]
        self._plant()

    @property
    def tree_count(self) -> int:
        """The number of finished trees."""
        return len(self._binned_trees)

    @property
    def best_count(self) -> int:
        """The smallest tree count with the lowest validation error so far."""
        return self.count_from.best_count if self.count_from else self._lowest_at

    def best_model(self) -> Ensemble:
        """Return the ensemble truncated to ``best_count`` trees."""
        return Ensemble(self.data.encoding, self.trees[: self.best_count], self.base)

    def needs_pass(self) -> bool:
        """Return whether a tree still needs to be grown or evaluated."""
        if self.count_from:
            return self.tree_count < self.best_count
        tree_limit = min(
            self.best_count + self.settings.patience, self.settings.max_trees
        )
        return len(self.validation_errors) <= tree_limit

    def is_finished(self) -> bool:
        """Return whether training is complete, including that of ``count_from`` if set."""
        return not self.needs_pass() and (
            not self.count_from or self.count_from.is_finished()
        )

    def ask(self) -> StatsRequest:
        """Build the request for the statistics to aggregate in the next pass."""
        oldest = self._saplings[0] if self._saplings else None
        return StatsRequest(
            self.loss,
            self.base,
            recent=self._binned_trees[self.applied_trees :],
            fits_held_out=self.count_from is not None,
            subsample=self.settings.subsample,
            sums_missing=self.settings.recheck_missing,
            growing=[self._outline(tree) for tree in self._saplings if tree.tips],
            grown=self._outline(oldest) if oldest and not oldest.tips else None,
        )

    def learn(self, request: StatsRequest, summary: HistogramSummary) -> None:
        """Record the errors, finalize the oldest tree if fully grown, and deepen the others."""
        if len(self.validation_errors) == self.tree_count:
            counts, sums = summary.errors
            train_error, validation_error = (sums / np.maximum(counts, 1)).tolist()
            self.train_errors.append(train_error)
            self.validation_errors.append(validation_error)
            if (
                validation_error
                < self.validation_errors[min(self._lowest_at, self.tree_count)]
            ):
                self._lowest_at = self.tree_count
        growing_trees = [tree for tree in self._saplings if tree.tips]
        if request.grown:
            self._finish(self._saplings[0], request.grown, summary)
        for tree, proposals in zip(growing_trees, summary.proposals, strict=True):
            split_leaves(tree, proposals, self.data.thresholds, self.settings)
        self._plant()

    def _outline(self, growing_tree: GrowingTree) -> TreeLayout:
        node_indices, splits = {}, []
        for index, (node_id, node) in enumerate(sorted(growing_tree.tree.items())):
            node_indices[node_id] = index
            if node.feature != LEAF:
                last_left_bin = self._last_left_bins[node.feature][node.threshold]
                splits += index, node.feature, last_left_bin, node.missing_left
        split_matrix = np.array(
            splits, np.min_scalar_type(max(splits, default=0))
        ).reshape(-1, 4)
        frontier = [node_indices[node_id] for node_id in growing_tree.tips]
        return TreeLayout(
            split_matrix,
            frontier,
            growing_tree.features.tolist(),
            growing_tree.sample_seed,
        )

    def _finish(
        self, growing_tree: GrowingTree, layout: TreeLayout, summary: HistogramSummary
    ) -> None:
        sums = dict(zip(sorted(growing_tree.tree), summary.nodes, strict=True))
        if self.settings.recheck_missing and update_missing_direction(
            growing_tree, sums, self.settings
        ):
            return
        leaf_values, tree = iter(summary.leaf_values), {}
        for node_id, node in sorted(growing_tree.tree.items()):
            value = (
                self.settings.learning_rate * next(leaf_values)
                if node.feature == LEAF
                else 0.0
            )
            tree[node_id] = node._replace(
                examples=int(sums[node_id][0, 0]), value=value
            )
        if self._keeps_trees:
            self.trees.append(PackedTree(tree))
            values = self.trees[-1].records["value"]
        else:
            values = np.array([node.value for node in tree.values()])
        self._binned_trees.append((layout.splits, values))
        self._saplings.popleft()

    def _plant(self) -> None:
        settings = self.settings
        tree_id = self.tree_count + len(self._saplings)
        lag = len(self._saplings) * settings.learning_rate
        if tree_id < settings.max_trees and lag <= settings.max_lag:
            rng = np.random.default_rng([settings.seed, tree_id])
            n_features = len(self.data.thresholds)
            features = rng.permutation(n_features)[
                : math.ceil(settings.colsample_bytree * n_features)
            ]
            self._saplings.append(
                GrowingTree(np.sort(features), int(rng.integers(2**63)))
            )


def grow(boosters: Sequence[Booster], concurrent_fits: int = 1) -> None:
    """Train boosters that share a dataset to completion, several per pass.

    Cores are allocated by each model's workload per pass, and reallocated when half of the models
    have finished or one would get more. A pass therefore shuffles about one set of histograms per
    core, not one per core and model. ``concurrent_fits`` is the number of calls sharing the cluster.
    """
    data = boosters[0].data
    cores = data.rows.sparkSession.sparkContext.defaultParallelism // concurrent_fits

    def allocate_tasks(models: Sequence[Booster]) -> dict[Booster, int]:
        max_tasks, min_tasks = (
            1 + data.count // n for n in (MIN_EXAMPLES_PER_TASK, MAX_EXAMPLES_PER_TASK)
        )
        core_counts = _allocate_cores(
            cores, tuple(_concurrent_tree_count(b.settings) for b in models)
        )
        return {
            b: max(min(max_tasks, max(2, n)), min_tasks)
            for b, n in zip(models, core_counts)
        }

    while batch := list(
        islice((b for b in boosters if not b.is_finished()), _MODELS_PER_PASS)
    ):
        # Schedule the longest tasks first so that short ones can share the remaining cores.
        batch.sort(key=lambda booster: -_concurrent_tree_count(booster.settings))
        tasks = allocate_tasks(batch)
        blocks = _partition_blocks(data, list(tasks.values()))
        active = dict(enumerate(batch))
        for booster in batch:
            booster.applied_trees = 0
        for pass_index in count():
            target_tasks = allocate_tasks(
                [booster for booster in batch if not booster.is_finished()]
            )
            if 2 * len(target_tasks) <= len(batch) or any(
                target_tasks[b] > tasks[b] for b in target_tasks
            ):
                break
            previous_blocks = blocks
            if pass_index % _PASSES_PER_ADVANCE == 0:
                blocks = _cache_outputs(blocks, active)
            if pass_index % _PASSES_PER_CHECKPOINT == 0:
                # Truncate the lineage so that losing an executor does not replay older trees.
                blocks.checkpoint()
            _run_pass(blocks, active)
            if previous_blocks is not blocks and previous_blocks.is_cached:
                previous_blocks.unpersist()
        blocks.unpersist()


def _concurrent_tree_count(settings: Trees) -> int:
    """Return how many trees a model grows at once, which approximates its workload per pass."""
    return 1 + int(min(settings.max_lag / settings.learning_rate, settings.max_depth))


@cache
def _allocate_cores(cores: int, loads: tuple[int, ...]) -> tuple[int, ...]:
    """Allocate cores to minimize the maximum load per core. Equal loads get equal core counts."""
    core_counts = np.ones(len(loads), int)
    while loads:
        load_per_core = np.divide(loads, core_counts)
        is_busiest = load_per_core == load_per_core.max()
        if core_counts.sum() + is_busiest.sum() > cores:
            break
        core_counts += is_busiest
    return tuple(core_counts.tolist())


def _run_pass(blocks: RDD[Block], boosters: Mapping[int, Booster]) -> None:
    requests = {
        i: booster.ask() for i, booster in boosters.items() if booster.needs_pass()
    }
    configs = {i: (boosters[i].loss, boosters[i].settings) for i in requests}
    stats = blocks.mapPartitions(partial(answer_all, questions=requests))
    if needs_shuffle := blocks.getNumPartitions() > len(boosters):
        stats = stats.partitionBy(len(requests), list(requests).index)
    for i, summary in stats.mapPartitions(partial(decide, aims=configs)).collect():
        boosters[i].learn(requests[i], summary)
    if needs_shuffle:
        # Waiting for garbage collection would let shuffle files from thousands of passes pile up.
        stats.cleanShuffleDependencies()


def _partition_blocks(data: TrainingData, tasks: Sequence[int]) -> RDD[Block]:
    """Build the blocks for all models, with ``tasks[i]`` partitions for model ``i``."""

    def offset_model_id(block: Block, offset: int) -> Block:
        return replace(block, model=offset + block.model)

    rdds = []
    for n_tasks, group in groupby(range(len(tasks)), tasks.__getitem__):
        model_ids = list(group)
        rdds.append(
            _blocks(data, len(model_ids), n_tasks).map(
                partial(offset_model_id, offset=model_ids[0])
            )
        )
    return data.rows.sparkSession.sparkContext.union(rdds)


def _blocks(data: TrainingData, models: int, tasks: int) -> RDD[Block]:
    """Pack the examples into array blocks, with ``tasks`` partitions per model.

    Uses an RDD because planning a DataFrame query for each pass would take longer than the pass.
    """
    spark = data.rows.sparkSession
    thresholds = data.thresholds
    distribute_package(spark)

    def serialize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in Block.pack(0, _iter_example_rows(batches), thresholds):
            yield pa.record_batch({"block": [pickle.dumps(block)]})

    def assign_blocks(
        partition: int, rows: Iterator[Sequence[bytes]]
    ) -> Iterator[Block]:
        return (
            replace(pickle.loads(block), model=partition // tasks) for (block,) in rows
        )

    serialized = (
        data.rows.repartition(tasks).mapInArrow(serialize_blocks, "block binary").rdd
    )
    return spark.sparkContext.union([serialized] * models).mapPartitionsWithIndex(
        assign_blocks
    )


def _iter_example_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield examples with features kept as arrays, as boxing a value costs more than binning it."""
    for batch in filter(len, batches):
        scalar_columns = (
            np.asarray(batch[name]).tolist() for name in ("label", "held_out", "draw")
        )
        yield from zip(to_feature_matrix(batch["features"]).T, *scalar_columns)


def _cache_outputs(blocks: RDD[Block], boosters: Mapping[int, Booster]) -> RDD[Block]:
    """Cache current predictions during the next pass, so later passes apply only newer trees."""
    requests = {
        i: b.ask()._replace(growing=(), grown=None) for i, b in boosters.items()
    }
    # A mapped RDD references its parent even after checkpointing, which retains all earlier
    # requests and checkpoint files. A union does not.
    updated_blocks = blocks.context.union([blocks]).map(
        partial(Block.advance, questions=requests)
    )
    updated_blocks.persist(StorageLevel.MEMORY_AND_DISK)
    for booster in boosters.values():
        booster.applied_trees = booster.tree_count
    return updated_blocks


def search(
    data: TrainingData, candidates: Sequence[tuple[Loss, Trees]]
) -> list[Booster]:
    """Train a booster per (loss, settings) candidate, with early stopping on the validation set."""
    boosters = _init_boosters(data, candidates)
    grow(boosters)
    return boosters


def fit_models(
    data: TrainingData,
    losses: Sequence[Loss],
    settings: Settings = DEFAULTS,
    concurrent_fits: int = 1,
) -> list[Ensemble]:
    """Fit one model per loss, choosing the tree count with the lowest validation error.

    With ``refit_on_validation``, that many trees are fitted on all examples in the same passes.
    """
    refit = settings.training.refit_on_validation
    configs = [(loss, settings.trees) for loss in losses]
    search_boosters = final_boosters = _init_boosters(
        data, configs, keep_trees=not refit
    )
    if refit:
        final_boosters = _init_boosters(
            data, [(b.loss, settings.trees, b) for b in search_boosters]
        )
    grow(list(dict.fromkeys([*search_boosters, *final_boosters])), concurrent_fits)
    for booster in final_boosters:
        log.info("chose %d trees for %s", booster.best_count, booster.loss)
    return [booster.best_model() for booster in final_boosters]


def fit_mean_model(
    data: TrainingData, settings: Settings = DEFAULTS, concurrent_fits: int = 1
) -> Ensemble:
    """Fit a single model with squared loss. See ``fit_models``."""
    return fit_models(data, [SquaredLoss()], settings, concurrent_fits)[0]


def _init_boosters(
    data: TrainingData, booster_args: Sequence[tuple], keep_trees: bool = True
) -> list[Booster]:
    factories = (
        partial(Booster, data, *args, keeps_trees=keep_trees) for args in booster_args
    )
    return run_concurrently(data.rows.sparkSession, *factories)
