"""Queries that train, compare, apply and explain delay models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadstead.functions.delay import QUANTILE_LEVELS
from roadstead.models.boosting import fit_mean_model
from roadstead.models.explain import explain
from roadstead.models.runs import MEAN
from roadstead.models.training_set import TrainingSet
from roadstead.plans import backtest, experiments, remaining_wait, training
from roadstead.plans.datasets import build_visit_features
from roadstead.plans.end_to_end import ForecastRun
from roadstead.queries import inputs
from roadstead.queries.inputs import QUERY_SETTINGS
from roadstead.runtime import materialize
from roadstead.schemas import VISIT_KEY
from roadstead.settings import PROSPECTIVE, Settings
from roadstead.sources.archive import Archive
from roadstead.sources.warehouse import Warehouse

TOP_FEATURES = 20

_OBSERVED_COLUMNS = (*VISIT_KEY, "arrival_time", "actual_minutes")


def _compute_point_forecasts(
    spark: SparkSession, folder: str, settings: Settings
) -> DataFrame:
    visits = inputs.visit_features(spark, folder, settings)
    result = training.train(Warehouse.temporary(spark), visits, settings, [MEAN])
    return result.forecasts.select(
        *_OBSERVED_COLUMNS, "predicted_log", "predicted_minutes"
    )


def train_delay_model(spark: SparkSession, folder: str) -> DataFrame:
    """Train a model on whole-visit features and return test set forecasts."""
    return _compute_point_forecasts(spark, folder, QUERY_SETTINGS)


def train_arrival_model(spark: SparkSession, folder: str) -> DataFrame:
    """Train a model on first-ping features and visit history, and return test set forecasts."""
    return _compute_point_forecasts(
        spark, folder, QUERY_SETTINGS.override(features={"mode": PROSPECTIVE})
    )


def train_quantile_models(spark: SparkSession, folder: str) -> DataFrame:
    """Train quantile models and return P10, P50 and P90 wait times for each test visit."""
    warehouse = Warehouse.temporary(spark)
    visits = inputs.visit_features(spark, folder)
    quantile_names = list(QUANTILE_LEVELS)
    result = training.train(
        warehouse, visits, QUERY_SETTINGS, quantile_names, kind="intervals"
    )
    return result.forecasts.select(*_OBSERVED_COLUMNS, *quantile_names)


def delay_training_run(spark: SparkSession, folder: str) -> DataFrame:
    """Run the full training job on the stored clean dataset and return test set forecasts."""
    result = training.run_training(inputs.with_clean(spark, folder), QUERY_SETTINGS)
    return result.forecasts.select(
        *_OBSERVED_COLUMNS, "predicted_minutes", *QUANTILE_LEVELS
    )


def score_with_saved_run(spark: SparkSession, folder: str) -> DataFrame:
    """Score every labeled visit with both the reloaded run and the original in-memory model."""
    warehouse = Warehouse.temporary(spark)
    visits = materialize(inputs.visit_features(spark, folder))
    original_model = training.train(warehouse, visits, QUERY_SETTINGS, [MEAN]).models[
        MEAN
    ]
    original_scores = visits.select(
        *VISIT_KEY, original_model.output(visits).alias("log_before_saving")
    )
    reloaded_scores = training.score_latest(
        warehouse, visits, QUERY_SETTINGS.features.mode
    )
    return reloaded_scores.join(original_scores, list(VISIT_KEY))


def top_feature_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Return the delay model's top 20 features by split count."""
    training_set = TrainingSet.of(inputs.visit_features(spark, folder), QUERY_SETTINGS)
    model = fit_mean_model(training_set.examples, QUERY_SETTINGS)
    return training.compute_feature_importance(spark, model).filter(
        f"place <= {TOP_FEATURES}"
    )


def explain_forecasts(spark: SparkSession, folder: str) -> DataFrame:
    """Compute per-feature Shapley values for each labeled visit's forecast."""
    training_set = TrainingSet.of(inputs.visit_features(spark, folder), QUERY_SETTINGS)
    return explain(
        fit_mean_model(training_set.examples, QUERY_SETTINGS), training_set.visits
    )


def export_model_trees(spark: SparkSession, folder: str) -> DataFrame:
    """Export the delay model to a table with one row per tree node."""
    visits = inputs.visit_features(spark, folder)
    return training.export_trees(Warehouse.temporary(spark), visits, QUERY_SETTINGS)


def train_remaining_wait_model(spark: SparkSession, folder: str) -> DataFrame:
    """Train a model and forecast the time until mooring at each ping of waiting test visits."""
    warehouse = inputs.with_clean(spark, folder)
    return remaining_wait.train_remaining_wait(warehouse, QUERY_SETTINGS).forecasts


def walk_forward_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast waits for each half-year's arrivals, training on waits completed before it."""
    return backtest.walk_forward(inputs.with_clean(spark, folder), QUERY_SETTINGS)


def quantile_early_stopping(spark: SparkSession, folder: str) -> DataFrame:
    """Report train/validation pinball loss per iteration and stopping points for P10/P50/P90."""
    return experiments.quantile_curves(
        inputs.visit_features(spark, folder), QUERY_SETTINGS
    )


def early_stopping_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Report train/validation error per boosting iteration and the early stopping point."""
    return experiments.learning_curve(
        inputs.visit_features(spark, folder), QUERY_SETTINGS
    )


def tune_delay_model(spark: SparkSession, folder: str) -> DataFrame:
    """Run a hyperparameter search to minimize validation error and return its trials."""
    visits = inputs.visit_features(spark, folder)
    return experiments.tune(Warehouse.temporary(spark), visits, QUERY_SETTINGS)


def compare_tree_learners(spark: SparkSession, folder: str) -> DataFrame:
    """Compare validation scores of a constant baseline, a random forest and boosted trees."""
    return experiments.compare_learners(
        inputs.visit_features(spark, folder), QUERY_SETTINGS
    )


def compare_training_strategies(spark: SparkSession, folder: str) -> DataFrame:
    """Compare test scores of a baseline and three other strategies on the stored clean dataset."""
    warehouse = inputs.with_clean(spark, folder)
    visits = build_visit_features(warehouse, QUERY_SETTINGS)
    return experiments.compare_strategies(warehouse, visits, QUERY_SETTINGS)


def reports_to_forecasts_run(spark: SparkSession, folder: str) -> DataFrame:
    """Run the pipeline, stopping and resuming once, and summarize its seven persisted stages."""
    archive = Archive(spark, folder)
    warehouse = Warehouse.temporary(spark, daily_bronze=False)

    def create_run() -> ForecastRun:
        responses = archive.responses()
        return ForecastRun(
            warehouse, archive.feed(), *responses, "archive", QUERY_SETTINGS
        )

    create_run().run(until="weather")
    resumed_run = create_run()
    resumed_run.run()
    return resumed_run.account()
