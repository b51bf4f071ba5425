"""Long training runs retain the final models' trees and release most intermediate state."""

import gc
import weakref

import pytest

from roadstead import DEFAULTS
from roadstead.models import boosting
from roadstead.models.encoding import FeatureEncoding
from roadstead.models.examples import TrainingData
from roadstead.models.losses import PinballLoss

STUMP_SETTINGS = DEFAULTS.override(trees={"max_trees": 16, "max_depth": 1})


@pytest.fixture(scope="module")
def examples(spark):
    df = spark.range(0, 1000, 1, 2).selectExpr(
        "id", "id % 9 AS x", "double(x) AS target_log"
    )
    return TrainingData.of(
        df, FeatureEncoding(["x"]), ["id"], "id % 5 = 0", DEFAULTS.trees.max_bins
    )


def test_blocks_from_earlier_passes_are_garbage_collected(examples, monkeypatch):
    live_rdds = weakref.WeakSet()
    live_counts = []
    original_run_pass = boosting._run_pass

    def spy_run_pass(blocks, boosters):
        live_rdds.add(blocks)
        gc.collect()
        live_counts.append(len(live_rdds))
        original_run_pass(blocks, boosters)

    monkeypatch.setattr(boosting, "_run_pass", spy_run_pass)
    boosting.search(examples, [(PinballLoss(0.5), STUMP_SETTINGS.trees)])
    assert len(live_counts) > 16
    assert max(live_counts) <= 2


def test_only_refit_booster_retains_trees(examples, monkeypatch):
    loss = PinballLoss(0.5)
    trained_boosters = []
    original_grow = boosting.grow
    (baseline,) = boosting.search(examples, [(loss, STUMP_SETTINGS.trees)])
    monkeypatch.setattr(
        boosting,
        "grow",
        lambda boosters, fits: trained_boosters.extend(boosters)
        or original_grow(boosters, fits),
    )
    (model,) = boosting.fit_models(examples, [loss], STUMP_SETTINGS)
    assert [len(booster.trees) for booster in trained_boosters] == [0, 16]
    assert trained_boosters[0].validation_errors == baseline.validation_errors
    assert len(model.trees) == baseline.best_count
