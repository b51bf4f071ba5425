"""Trees trained together share one histogram pass and get the same sums as when trained alone."""

import numpy as np
import pytest

from roadstead.models.histograms import Block, TreeLayout, StatsRequest
from roadstead.models.losses import SquaredLoss

SIZE, WIDTH = 5000, 12
TREES = [
    TreeLayout(
        np.array([[0, 1, 2, 0], [2, 3, 1, 1]]), [4, 1], list(range(2, WIDTH)), 3**39
    ),
    TreeLayout(np.array([[0, 0, 1, 1]]), [1, 2], list(range(WIDTH - 1)), 5**27),
    TreeLayout(np.zeros((0, 4), int), [0], list(range(WIDTH)), 7**22),
]


def answer(trees, scale=1):
    rng = np.random.default_rng(0)
    features = rng.choice([np.nan, 0, 1, 2], (SIZE, WIDTH))
    keys = rng.integers(2**62, size=SIZE)
    rows = zip(features, rng.normal(0, scale, SIZE), [False] * SIZE, keys)
    (block,) = Block.pack(0, rows, [np.array([0.5, 1.5], np.float32)] * WIDTH)
    return block.answer(
        StatsRequest(SquaredLoss(), 0.0, [], True, 0.8, False, trees, None)
    )


@pytest.mark.parametrize("scale", [1, 5000])
def test_batched_histograms_match_single_tree_histograms(scale):
    batched_stats = answer(TREES, scale)
    for i, tree in enumerate(TREES):
        single_stats = answer([tree], scale)
        assert batched_stats.counts[i].tolist() == single_stats.counts[0].tolist()
        assert batched_stats.gradients[i].tolist() == single_stats.gradients[0].tolist()


def test_shallow_trees_share_one_pass_per_feature(monkeypatch):
    calls, original_bincount = [], np.bincount
    monkeypatch.setattr(
        np, "bincount", lambda *args: calls.append(1) or original_bincount(*args)
    )
    answer(TREES)
    assert len(calls) <= WIDTH + len(TREES)
