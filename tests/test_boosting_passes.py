"""Training passes avoid redundant computation and keep all cores busy."""

import pytest
from pyspark import SparkContext

from roadstead import DEFAULTS
from roadstead.models import boosting
from roadstead.models.encoding import FeatureEncoding
from roadstead.models.examples import TrainingData
from roadstead.models.losses import SquaredLoss


def make_stump_config(max_trees):
    return (
        SquaredLoss(),
        DEFAULTS.override(trees={"max_trees": max_trees, "max_depth": 1}).trees,
    )


@pytest.fixture(scope="module")
def examples(spark):
    df = spark.range(0, 1000, 1, 2).selectExpr(
        "id", "nullif(id % 9, 0) AS x", "double(id % 9) AS target_log"
    )
    return TrainingData.of(
        df, FeatureEncoding(["x"]), ["id"], "id % 5 = 0", DEFAULTS.trees.max_bins
    )


def test_examples_are_batched_into_blocks_before_rdd_conversion(examples, monkeypatch):
    df_class = type(examples.rows)
    converted_row_counts = []
    original_to_rdd = df_class.rdd.func

    def spy_to_rdd(df):
        converted_row_counts.append(df.count())
        return original_to_rdd(df)

    monkeypatch.setattr(df_class, "rdd", property(spy_to_rdd))
    blocks = boosting._blocks(examples, models=2, tasks=2).collect()
    assert converted_row_counts == [2]
    assert [block.model for block in blocks] == [0, 0, 1, 1]
    assert sum(len(block.labels) for block in blocks) == 2000
    assert sum(block.n_train for block in blocks) == 1600
    assert all((block.bins[0] == block.labels).all() for block in blocks)


def test_limiting_tree_replay_per_pass_produces_same_model(examples, monkeypatch):
    replay_counts = []
    original_run_pass = boosting._run_pass

    def spy_run_pass(blocks, boosters):
        replay_counts.append(len(boosters[0].ask().recent))
        original_run_pass(blocks, boosters)

    monkeypatch.setattr(boosting, "_run_pass", spy_run_pass)
    (incremental_booster,) = boosting.search(examples, [make_stump_config(12)])
    assert max(replay_counts) < 5

    monkeypatch.setattr(
        boosting, "_PASSES_PER_ADVANCE", boosting._PASSES_PER_CHECKPOINT
    )
    (replay_booster,) = boosting.search(examples, [make_stump_config(12)])
    assert incremental_booster.trees == replay_booster.trees
    assert incremental_booster.validation_errors == replay_booster.validation_errors


def test_cores_are_reallocated_when_a_model_finishes(examples, monkeypatch):
    allocations = []
    original_blocks = boosting._blocks

    def spy_blocks(data, models, tasks):
        allocations.append((models, tasks))
        return original_blocks(data, models, tasks)

    monkeypatch.setattr(boosting, "_blocks", spy_blocks)
    monkeypatch.setattr(boosting, "MIN_EXAMPLES_PER_TASK", 1)
    monkeypatch.setattr(SparkContext, "defaultParallelism", 6)
    small_booster, large_booster, _ = boosting.search(
        examples, [make_stump_config(1), make_stump_config(3), make_stump_config(3)]
    )
    assert allocations == [(3, 2), (2, 3)]
    assert (large_booster.trees[:1], len(large_booster.trees)) == (
        small_booster.trees,
        3,
    )


def test_model_with_more_concurrent_trees_gets_more_cores(examples, monkeypatch):
    candidates = [
        (
            SquaredLoss(),
            DEFAULTS.override(trees={"max_trees": 1, "learning_rate": rate}).trees,
        )
        for rate in (0.2, 0.01)
    ]
    expected = [booster.trees for booster in boosting.search(examples, candidates)]
    learning_rates = []
    original_run_pass = boosting._run_pass

    def spy_run_pass(blocks, boosters):
        if not learning_rates:
            learning_rates.extend(
                boosters[block.model].settings.learning_rate
                for block in blocks.collect()
            )
        original_run_pass(blocks, boosters)

    monkeypatch.setattr(boosting, "_run_pass", spy_run_pass)
    monkeypatch.setattr(boosting, "MIN_EXAMPLES_PER_TASK", 1)
    monkeypatch.setattr(SparkContext, "defaultParallelism", 6)
    assert [
        booster.trees for booster in boosting.search(examples, candidates)
    ] == expected
    assert learning_rates == [0.01] * 5 + [0.2] * 2
