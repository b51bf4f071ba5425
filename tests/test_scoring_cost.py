"""Scoring evaluates each distinct split once, regardless of how many trees use it."""

import numpy as np

from roadstead.models import ensemble
from roadstead.models.ensemble import Node, PackedTree


def test_identical_splits_are_evaluated_once_across_trees(monkeypatch):
    evaluated_splits = []
    original_goes_right = ensemble.goes_right

    def goes_right_spy(values, *split):
        evaluated_splits.append(split)
        return original_goes_right(values, *split)

    monkeypatch.setattr(ensemble, "goes_right", goes_right_spy)
    trees = [
        PackedTree(
            {1: Node(0, 0.5, missing_left), 2: Node(value=1.0), 3: Node(value=10.0)}
        )
        for missing_left in [True, False] * 50
    ]
    outputs = ensemble.add_tree_outputs(np.zeros(3), trees, np.array([[0, 1, np.nan]]))
    assert outputs.tolist() == [100, 1000, 550]
    assert evaluated_splits == [(0, 0.5, True), (0, 0.5, False)]
