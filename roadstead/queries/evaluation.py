"""Metrics and diagnostics for past training runs, computed from their logged forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadstead.models import evaluation, registry
from roadstead.runtime import materialize_parquet, create_scratch_dir
from roadstead.sources.archive import Archive


def forecasts_in_minutes(spark: SparkSession, folder: str) -> DataFrame:
    """Convert logged model outputs to minutes and pair them with the capped actual delay."""
    archive = Archive(spark, folder)
    return evaluation.clean_forecast_log(
        archive.forecast_log(), archive.model_runs()
    ).select(
        "forecast_id",
        "run_id",
        "actual",
        "actual_log",
        "predicted",
        "predicted_log",
        *evaluation.BOUNDS,
        "residual",
        "actual_class",
        "predicted_class",
    )


def _materialize_forecasts(spark: SparkSession, folder: str) -> DataFrame:
    return materialize_parquet(forecasts_in_minutes(spark, folder).drop("forecast_id"))


def regression_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute error metrics, R-squared and delay-class accuracy for each run's point forecasts."""
    metrics = evaluation.regression_metrics(_materialize_forecasts(spark, folder))
    return metrics.join(Archive(spark, folder).model_runs(), "run_id").select(
        "run_id",
        "cap_hours",
        "forecasts",
        "mae",
        "rmse",
        "median_ae",
        "r2",
        "r2_log",
        "mape",
        "category_accuracy",
    )


def delay_class_confusion(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the delay-class confusion matrix for each run."""
    return evaluation.confusion_matrix(forecasts_in_minutes(spark, folder))


def interval_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute P10-P90 interval coverage and width, and P50 error, for each run."""
    return evaluation.interval_metrics(_materialize_forecasts(spark, folder))


def quantile_calibration(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the empirical coverage and pinball loss of each run's P10, P50 and P90 forecasts."""
    return evaluation.quantile_calibration(forecasts_in_minutes(spark, folder))


def residual_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a 100-bin histogram of each run's residuals."""
    return evaluation.residual_histogram(forecasts_in_minutes(spark, folder))


def residual_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each run's bias and tail errors, with the P99 of actual and predicted delays."""
    return evaluation.residual_summary(forecasts_in_minutes(spark, folder))


def sample_forecasts(spark: SparkSession, folder: str) -> DataFrame:
    """Sample up to 5,000 pairs of actual and predicted delays per run for plotting."""
    plot_columns = ["forecast_id", "run_id", "actual", "predicted"]
    return evaluation.sample_forecasts(
        forecasts_in_minutes(spark, folder).select(*plot_columns)
    )


def strategy_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each logged experiment's strategies against its baseline and identify the best."""
    metrics = evaluation.regression_metrics(forecasts_in_minutes(spark, folder))
    return evaluation.strategy_leaderboard(metrics, Archive(spark, folder).model_runs())


def publish_run_registry(spark: SparkSession, folder: str) -> DataFrame:
    """Publish every run's settings and metrics to the registry, then read it back."""
    path = create_scratch_dir(spark, "registry")
    runs = Archive(spark, folder).model_runs()
    registry.publish_runs(runs, forecasts_in_minutes(spark, folder), path)
    return registry.read_registry(spark, path)
