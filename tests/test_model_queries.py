"""Tests for the output rows and held-out accuracy of queries that use fitted models.

These use the largest sample archive, where a constant baseline would fail each test. Accuracy
thresholds must be met even with a low ``max_trees``; the default limit is used to test early stopping.
"""

from functools import cache

import numpy as np
import pandas as pd
import pytest
from pytest import approx

from roadstead import DEFAULTS, Settings
from roadstead.functions.delay import QUANTILE_LEVELS
from roadstead.queries import inputs, live, training
from roadstead.queries.inputs import QUERY_SETTINGS
from roadstead.runtime import materialize
from tests.builders import records
from tests.comparing import assert_same_rows, run_reference_query

LOW_MAX_TREES_SETTINGS = QUERY_SETTINGS.override(trees={"max_trees": 100})
VISIT_KEY = ["mmsi", "visit_id"]
OBSERVED_COLUMNS = [*VISIT_KEY, "arrival_time", "actual_minutes"]


@pytest.fixture(scope="module")
def folder(data_dir):
    """Yield the archive path, caching its clean dataset and feature tables across all queries."""
    build_features = inputs.visit_features
    cached_features = cache(
        lambda spark, folder, settings: materialize(
            build_features(spark, folder, settings)
        )
    )

    def get_visit_features(spark, folder, settings=QUERY_SETTINGS):
        return cached_features(spark, folder, Settings(features=settings.features))

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(inputs, "visit_features", get_visit_features)
        patch.setattr(inputs, "with_clean", cache(inputs.with_clean))
        for module in (inputs, training):
            patch.setattr(module, "QUERY_SETTINGS", LOW_MAX_TREES_SETTINGS)
        yield str(data_dir / "sf0.1")


@pytest.fixture(scope="module")
def split(folder):
    return run_reference_query("temporal_split", folder)


@pytest.fixture(scope="module")
def fitted(split):
    return split.filter(split["in_final_fit"])["target_log"].to_numpy()


def get_visits_in_split(visits, split_name):
    return visits.filter(visits["split"].to_numpy() == split_name)


def error_ratio(actual_minutes, predicted_log, baseline_log):
    """Return the model's log-scale MSE divided by that of a constant baseline."""
    target = np.log1p(actual_minutes)
    return ((target - predicted_log) ** 2).mean() / (
        (target - baseline_log) ** 2
    ).mean()


def test_queries_use_same_tree_settings_as_jobs():
    assert QUERY_SETTINGS.trees == DEFAULTS.trees


@pytest.mark.parametrize(
    ("query", "ratio"),
    [(training.train_delay_model, 0.5), (training.train_arrival_model, 0.8)],
)
def test_point_forecasts_beat_mean_baseline_on_test_year(
    spark, folder, split, fitted, query, ratio
):
    forecasts = query(spark, folder)
    assert_same_rows(
        forecasts.select(OBSERVED_COLUMNS),
        get_visits_in_split(split, "test").select(OBSERVED_COLUMNS),
    )
    test_pdf = forecasts.toPandas()
    np.testing.assert_allclose(
        test_pdf.predicted_minutes, np.expm1(test_pdf.predicted_log).clip(0)
    )
    assert (
        error_ratio(test_pdf.actual_minutes, test_pdf.predicted_log, fitted.mean())
        < ratio
    )


@pytest.mark.parametrize(
    "query", [training.delay_training_run, training.train_quantile_models]
)
def test_prediction_intervals_are_calibrated_and_beat_baseline_on_test_year(
    spark, folder, split, fitted, query
):
    forecasts = query(spark, folder).where("least(p10, p50, p90) >= 0").dropna()
    assert_same_rows(
        forecasts.select(OBSERVED_COLUMNS),
        get_visits_in_split(split, "test").select(OBSERVED_COLUMNS),
    )

    test_pdf = forecasts.toPandas()
    target = np.log1p(test_pdf.actual_minutes)
    if query is training.delay_training_run:
        predicted_log = np.log1p(test_pdf.predicted_minutes)
        assert error_ratio(test_pdf.actual_minutes, predicted_log, fitted.mean()) < 0.5
    assert (
        0.7 < test_pdf.actual_minutes.between(test_pdf.p10, test_pdf.p90).mean() < 0.9
    )
    for name, level in QUANTILE_LEVELS.items():
        model_loss, baseline_loss = (
            np.maximum(level * residuals, (level - 1) * residuals).mean()
            for residuals in (
                target - np.log1p(test_pdf[name]),
                target - np.quantile(fitted, level),
            )
        )
        assert model_loss < 0.8 * baseline_loss


def test_reloaded_run_reproduces_predictions_for_every_visit(
    spark, folder, split, fitted
):
    scored = training.score_with_saved_run(spark, folder).toArrow()
    assert_same_rows(
        scored.select([*OBSERVED_COLUMNS, "split"]),
        split.select([*OBSERVED_COLUMNS, "split"]),
    )
    assert scored["predicted_log"].equals(scored["log_before_saving"])
    test_pdf = get_visits_in_split(scored, "test").to_pandas()
    assert (
        error_ratio(test_pdf.actual_minutes, test_pdf.predicted_log, fitted.mean())
        < 0.5
    )


def test_importance_ranks_selected_features_by_split_count_then_name(spark, folder):
    top_features = records(training.top_feature_importance(spark, folder), "place")
    pruning_results = run_reference_query(
        "prune_correlated_features", folder
    ).to_pylist()
    assert [row["place"] for row in top_features] == list(range(1, 21))
    assert top_features == sorted(
        top_features, key=lambda row: (-row["splits"], row["feature"])
    )
    assert {row["feature"] for row in top_features} <= {
        row["feature"] for row in pruning_results if row["kept"]
    }
    assert (
        top_features[0]["total_splits"]
        >= sum(row["splits"] for row in top_features)
        > 0
    )


def test_feature_contributions_and_baseline_sum_to_forecast(spark, data_dir):
    explanations = training.explain_forecasts(
        spark, str(data_dir / "sf0.01")
    ).toPandas()
    by_visit = explanations.groupby(VISIT_KEY)
    assert explanations.contribution.abs().max() > 0
    np.testing.assert_allclose(
        by_visit.contribution.sum() + by_visit.baseline_log.first(),
        by_visit.predicted_log.first(),
    )


def test_exported_tree_nodes_can_be_recalculated_from_visits(spark, folder, split):
    nodes = (
        training.export_model_trees(spark, folder)
        .toPandas()
        .sort_values(["tree", "node"])
    )
    visits = run_reference_query("visit_features_retrospective", folder).to_pandas()
    visits = visits.merge(
        split.select([*VISIT_KEY, "target_log", "in_final_fit"]).to_pandas()
    )
    target = visits.target_log.to_numpy()
    train_mask = visits.in_final_fit.to_numpy()
    forecast = np.full(len(visits), target[train_mask].mean())
    assert nodes.leaf_value.iloc[0] == approx(forecast[0])

    def compute_leaf_stats(node_mask):
        residual_sum = (target - forecast)[node_mask & train_mask].sum()
        return (
            np.sign(residual_sum) * max(abs(residual_sum) - 0.183, 0),
            (node_mask & train_mask).sum() + 0.0809,
        )

    def compute_split_gain(node_mask, left_mask):
        child_stats = compute_leaf_stats(node_mask & left_mask), compute_leaf_stats(
            node_mask & ~left_mask
        )
        return sum(
            residual_sum**2 / size if size > 157 else -np.inf
            for residual_sum, size in child_stats
        )

    for _, tree in nodes[nodes.tree > 0].groupby("tree"):
        node_masks = {1: np.ones(len(visits), bool)}
        tree_output = np.zeros(len(visits))
        for node in tree.itertuples():
            node_mask = node_masks[node.node]
            assert node.visits == (node_mask & train_mask).sum() >= 157
            if pd.isna(node.feature):
                assert node.leaf_value == approx(
                    0.0236 * np.divide(*compute_leaf_stats(node_mask)), abs=1e-7
                )
                tree_output[node_mask] = node.leaf_value
                continue
            values = visits[node.feature].to_numpy(float)
            left_mask = np.where(
                np.isnan(values), node.missing_left, ~(values > node.threshold)
            )
            assert (
                compute_split_gain(node_mask, left_mask)
                > compute_split_gain(node_mask, left_mask ^ np.isnan(values)) - 1e-5
            )
            node_masks |= {
                2 * node.node: node_mask & left_mask,
                2 * node.node + 1: node_mask & ~left_mask,
            }
        forecast += tree_output
    actual_minutes = np.expm1(target[~train_mask])
    assert (
        error_ratio(actual_minutes, forecast[~train_mask], target[train_mask].mean())
        < 0.5
    )


def test_early_stopping_triggers_before_default_max_trees(spark, archive, monkeypatch):
    monkeypatch.setattr(training, "QUERY_SETTINGS", QUERY_SETTINGS)
    curve = records(training.early_stopping_curve(spark, archive), "trees")
    (best,) = [row for row in curve if row["is_best"]]
    assert [row["trees"] for row in curve] == list(range(1, best["trees"] + 101))
    assert len(curve) < best["max_trees"] == 2000


def test_learning_curve_improves_and_marks_first_minimum_as_best(spark, folder, split):
    curve = records(training.early_stopping_curve(spark, folder), "trees")
    (best,) = [row for row in curve if row["is_best"]]
    assert best == min(curve, key=lambda row: row["val_mae_log"])
    assert best["val_mae_log"] < 0.6 * curve[0]["val_mae_log"]
    assert best["n_train"] == get_visits_in_split(split, "train").num_rows


def test_quantile_models_improve_gradually_until_training_stops(spark, folder, split):
    curves = (
        training.quantile_early_stopping(spark, folder).toPandas().sort_values("trees")
    )
    target = get_visits_in_split(split, "train")["target_log"].to_numpy()
    for name, level in QUANTILE_LEVELS.items():
        curve = curves[curves.bound == name.upper()].set_index("trees")
        best_iteration = curve.val_loss.idxmin()
        assert list(curve.index) == list(
            range(min(best_iteration + 100, LOW_MAX_TREES_SETTINGS.trees.max_trees) + 1)
        )
        assert list(curve.index[curve.is_best]) == [best_iteration]
        residuals = target - np.quantile(target, level, method="inverted_cdf")
        assert curve.train_loss[0] == approx(
            np.maximum(level * residuals, (level - 1) * residuals).mean()
        )
        assert curve.val_loss[best_iteration] < 0.7 * curve.val_loss[0]
        assert curve.train_loss.pct_change().abs().max() < 0.06


def test_tuning_trials_meet_minimum_r2_on_validation_split(spark, folder, split):
    trials = records(training.tune_delay_model(spark, folder))
    assert len(trials) == QUERY_SETTINGS.training.trials
    for trial in trials:
        assert (
            trial["n_validation"] == get_visits_in_split(split, "validation").num_rows
        )
        assert trial["val_r2"] > 0.2 and trial["trees"] > 1


def test_both_tree_learners_beat_mean_baseline(spark, folder, split):
    scores = {
        row["learner"]: row
        for row in records(training.compare_tree_learners(spark, folder))
    }
    baseline_minutes = np.expm1(
        np.mean(get_visits_in_split(split, "train")["target_log"])
    )
    actual_minutes = get_visits_in_split(split, "validation")[
        "actual_minutes"
    ].to_numpy()
    assert scores["constant"]["mae"] == approx(
        np.abs(actual_minutes - baseline_minutes).mean()
    )
    for learner in ("random_forest", "boosted_trees"):
        assert scores[learner]["r2_log"] > scores["constant"]["r2_log"] + 0.3


def test_training_strategies_apply_their_settings_and_meet_minimum_r2(
    spark, folder, split
):
    results = training.compare_training_strategies(spark, folder)
    baseline, combined, enhanced, no_merge = rows = records(results, "strategy")
    n_train, n_validation = (
        get_visits_in_split(split, name).num_rows for name in ("train", "validation")
    )
    assert [row["n_fit"] for row in rows] == [
        n_train + n_validation,
        n_train,
        n_train + n_validation,
        n_train,
    ]
    assert [row["cap_hours"] for row in rows] == [72, 48, 72, 72]
    assert no_merge["n_features"] == baseline["n_features"] < combined["n_features"]
    assert enhanced["r2_gain"] == approx(enhanced["r2"] - baseline["r2"])
    assert [row["r2"] for row in rows if row["is_best"]] == [
        max(row["r2"] for row in rows)
    ]
    assert min(row["r2_log"] for row in rows) > 0.5


def test_backtest_trains_only_on_visits_moored_before_cutoff(spark, folder, split):
    backtest = training.walk_forward_backtest(spark, folder).toArrow()
    held_out_visits = split.filter(split["split"].to_numpy() != "train")
    assert_same_rows(
        backtest.select(OBSERVED_COLUMNS), held_out_visits.select(OBSERVED_COLUMNS)
    )

    moorings = run_reference_query("visit_delays", folder).select(
        [*VISIT_KEY, "t_moored"]
    )
    visits = split.to_pandas().merge(moorings.to_pandas())
    for cutoff, fold in backtest.to_pandas().groupby("cutoff"):
        train_targets = visits.target_log[visits.t_moored < cutoff]
        assert fold.arrival_time.between(
            cutoff, cutoff + pd.DateOffset(months=6), "left"
        ).all()
        assert set(fold.n_fit) == {len(train_targets)}
        np.testing.assert_allclose(fold.constant_log, train_targets.mean())
        assert (
            error_ratio(fold.actual_minutes, fold.predicted_log, fold.constant_log)
            < 0.7
        )


def test_forecasts_remaining_wait_for_every_waiting_ping_in_test_split(
    spark, folder, split
):
    pings = (
        run_reference_query("dwell_times", folder)
        .select([*VISIT_KEY, "base_date_time"])
        .to_pandas()
    )
    visits = run_reference_query("visit_delays", folder).select(
        [*VISIT_KEY, "t_enter", "t_moored"]
    )
    pings = pings.merge(visits.to_pandas()).merge(
        split.select([*VISIT_KEY, "split"]).to_pandas()
    )
    pings = pings[pings.base_date_time < pings.t_moored].sort_values(
        ["mmsi", "base_date_time"]
    )
    remaining_minutes = (
        (pings.t_moored - pings.base_date_time).dt.total_seconds() / 60
    ).clip(upper=4320)
    waited_seconds = (pings.base_date_time - pings.t_enter).dt.total_seconds()
    is_test = pings.split == "test"

    test_pdf = training.train_remaining_wait_model(spark, folder).toArrow().to_pandas()
    test_pdf = test_pdf.sort_values(["mmsi", "base_date_time"])
    np.testing.assert_allclose(test_pdf.remaining_minutes, remaining_minutes[is_test])
    np.testing.assert_allclose(test_pdf.waited_minutes, waited_seconds[is_test] / 60)
    baseline_log = np.log1p(remaining_minutes[~is_test]).mean()
    assert (
        error_ratio(test_pdf.remaining_minutes, test_pdf.predicted_log, baseline_log)
        < 0.65
    )


def test_restarted_run_reports_row_counts_for_all_seven_stages(spark, archive):
    run_summary = training.reports_to_forecasts_run(spark, archive)
    split = run_reference_query("temporal_split", archive)
    n_pings, n_hours = (
        run_reference_query(name, archive).num_rows
        for name in ("bronze_pings", "hourly_weather")
    )
    assert [
        (row["stage"], row["row_count"]) for row in records(run_summary, "stage_no")
    ] == [
        ("bronze", n_pings),
        ("gold", n_pings),
        ("weather", n_hours),
        ("merged", n_pings),
        ("clean", n_pings),
        ("features", split.num_rows),
        ("forecasts", get_visits_in_split(split, "test").num_rows),
    ]


def test_stream_emits_one_forecast_per_visit_and_beats_mean_baseline(
    spark, folder, fitted
):
    forecasts = live.stream_arrival_forecasts(spark, folder).where(
        "predicted_minutes >= 0"
    )
    visits = run_reference_query("stream_visit_delays", folder)
    assert_same_rows(
        forecasts.selectExpr("mmsi", "arrival_time AS t_enter", "delay_minutes"),
        visits.select(["mmsi", "t_enter", "delay_minutes"]),
    )
    test_pdf = forecasts.where("out_of_sample AND delay_minutes <= 43200").toPandas()
    actual_minutes = test_pdf.delay_minutes.clip(upper=4320)
    assert error_ratio(actual_minutes, test_pdf.predicted_log, fitted.mean()) < 0.9
