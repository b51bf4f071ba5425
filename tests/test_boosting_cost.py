"""Training keeps driver result size and memory use low, regardless of task and tree counts."""

import pickle
import tracemalloc

import numpy as np
import pytest

from roadstead import DEFAULTS
from roadstead.models import boosting
from roadstead.models.encoding import FeatureEncoding
from roadstead.models.ensemble import Ensemble, Node
from roadstead.models.examples import TrainingData
from roadstead.models.histograms import Block, TreeLayout, StatsRequest
from roadstead.models.losses import GRID_STEPS, PinballLoss, SquaredLoss
from roadstead.plans.training import get_run_store
from tests.event_log import measuring_work

LARGE_TREE_SETTINGS = DEFAULTS.override(trees={"max_trees": 4, "min_child_samples": 10})


def make_large_model():
    tree = {
        n: Node(0, n / 7, True, n) if n < 64 else Node(value=n / 3)
        for n in range(1, 128)
    }
    return Ensemble(
        FeatureEncoding(["x"]), [pickle.loads(pickle.dumps(tree)) for _ in range(300)]
    )


def measure_peak_memory(func):
    tracemalloc.start()
    try:
        return func(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_distributed_fit_produces_same_models_without_collecting_histograms(
    spark, monkeypatch
):
    feature_names = [f"x{i}" for i in range(20)]
    feature_exprs = (
        f"hash(id, {i}) / 2e9 AS {name}" for i, name in enumerate(feature_names)
    )
    df = spark.range(3000).selectExpr(
        "id", *feature_exprs, "x0 + x1 * x2 AS target_log"
    )
    examples = TrainingData.of(
        df,
        FeatureEncoding(feature_names),
        ["id"],
        "id % 5 = 0",
        LARGE_TREE_SETTINGS.trees.max_bins,
    )
    losses = [SquaredLoss(), PinballLoss(0.9)]
    expected = boosting.fit_models(examples, losses, LARGE_TREE_SETTINGS)

    monkeypatch.setattr(boosting, "MAX_EXAMPLES_PER_TASK", 1000)
    with measuring_work(spark) as metrics:
        assert boosting.fit_models(examples, losses, LARGE_TREE_SETTINGS) == expected
    assert max(metrics.bytes_collected) < 200_000


@pytest.mark.parametrize("scale", [1, 700])
def test_histograms_are_exact_for_small_and_large_residuals(scale):
    rng, n_rows = np.random.default_rng(0), 40_000
    steps = rng.integers(-GRID_STEPS, scale * GRID_STEPS, n_rows)
    bins = rng.integers(3, size=n_rows)
    rows = (
        ([(np.nan, 0, 1)[bin_index]], step / GRID_STEPS, False, 1)
        for bin_index, step in zip(bins, steps)
    )
    (block,) = Block.pack(0, rows, [np.array([0.5], np.float32)])
    root = TreeLayout(np.zeros((0, 4), int), tips=[0], features=[0], sample_seed=1)
    stats = block.answer(
        StatsRequest(SquaredLoss(), 0.0, [], True, 1.0, False, [root], None)
    ).narrow()
    assert stats.counts[0].ravel().tolist() == np.bincount(bins).tolist()
    assert stats.gradients[0].ravel().tolist() == [
        steps[bins == bin_index].sum() for bin_index in range(3)
    ]


def test_model_memory_per_node_is_bounded():
    pickled = pickle.dumps(make_large_model())
    model, peak_bytes = measure_peak_memory(lambda: pickle.loads(pickled))
    assert peak_bytes < 100 * sum(map(len, model.trees))
