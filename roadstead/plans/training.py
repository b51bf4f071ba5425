"""Jobs that train delay models from a visit feature table, save them, and run batch scoring."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from roadstead import schemas
from roadstead.errors import ValidationError
from roadstead.frames import with_columns, create_small_df, summarize
from roadstead.functions.delay import QUANTILE_LEVELS, to_minutes
from roadstead.models import evaluation
from roadstead.models.boosting import fit_mean_model, fit_models
from roadstead.models.encoding import FeatureEncoding
from roadstead.models.ensemble import NODE_SCHEMA, Ensemble
from roadstead.models.explain import explain
from roadstead.models.losses import PinballLoss, SquaredLoss
from roadstead.models.runs import MEAN, RunStore, SavedRun
from roadstead.models.selection import CorrelationMatrix, feature_columns
from roadstead.models.splits import TEST, with_split
from roadstead.models.training_set import TrainingSet
from roadstead.plans.datasets import build_visit_features
from roadstead.runtime import run_concurrently, materialize
from roadstead.schemas import BIGINT, BOOLEAN, DOUBLE, INT, STRING, struct
from roadstead.settings import DEFAULTS, Settings
from roadstead.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

LOSSES = {
    MEAN: SquaredLoss(),
    **{name: PinballLoss(level) for name, level in QUANTILE_LEVELS.items()},
}
EXPORT_KIND = "exported"

_FEATURE_SELECTION_SCHEMA = struct(
    feature=STRING, feature_no=INT, mean_abs_corr=DOUBLE, kept=BOOLEAN
)
_FEATURE_IMPORTANCE_SCHEMA = struct(
    place=INT, feature=STRING, splits=BIGINT, total_splits=BIGINT
)


@dataclass(frozen=True)
class TrainingResult:
    """The fitted models, their saved run, and their test set forecasts."""

    models: Mapping[str, Ensemble]
    run: SavedRun
    forecasts: DataFrame


def get_run_store(warehouse: Warehouse, kind: str) -> RunStore:
    """Return the run store for ``kind``, such as a feature mode."""
    return RunStore(warehouse.location / "runs" / kind)


def select_features(
    warehouse: Warehouse, visits: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Prune correlated features using non-test visits and save the selected feature names.

    Returns the keep/drop decision for each feature.
    """
    train_val_visits = with_split(visits, settings.training).filter("in_final_fit")
    features = feature_columns(visits)
    matrix = CorrelationMatrix.of(train_val_visits, features)
    decisions = matrix.verdicts(features, settings.training.max_correlation)
    selected_features = [decision.feature for decision in decisions if decision.kept]
    (warehouse.location / f"{settings.features.mode}_kept_features.json").write_json(
        selected_features
    )
    return create_small_df(
        warehouse.spark, map(asdict, decisions), _FEATURE_SELECTION_SCHEMA
    )


def forecast(models: Mapping[str, Ensemble], visits: DataFrame) -> DataFrame:
    """Add each model's predictions to ``visits``.

    The mean model adds ``predicted_log`` and ``predicted_minutes``. Every other model adds one
    column, in minutes, named after the model.
    """
    columns = {}
    for name, model in models.items():
        if name == MEAN:
            columns["predicted_log"] = model.output(visits)
            columns["predicted_minutes"] = to_minutes("predicted_log")
        else:
            columns[name] = to_minutes(model.output(visits))
    return with_columns(visits.drop(*columns), **columns)


def compute_feature_importance(spark: SparkSession, model: Ensemble) -> DataFrame:
    """Rank all of a model's features by split count."""
    counts = model.split_counts()
    rows = (
        {
            "place": rank,
            "feature": name,
            "splits": splits,
            "total_splits": sum(counts.values()),
        }
        for rank, (name, splits) in enumerate(counts.items(), start=1)
    )
    return create_small_df(spark, rows, _FEATURE_IMPORTANCE_SCHEMA)


def train(
    warehouse: Warehouse,
    visits: DataFrame,
    settings: Settings = DEFAULTS,
    model_names: Sequence[str] = tuple(LOSSES),
    kind: str | None = None,
    save_residuals: bool = False,
) -> TrainingResult:
    """Fit the named models together, evaluate them on the test set, and save a new run.

    The run is saved under ``kind``, which defaults to the feature mode.
    """
    training_set = TrainingSet.of(visits, settings)
    fitted_models = fit_models(
        training_set.examples, [LOSSES[name] for name in model_names], settings
    )
    models = dict(zip(model_names, fitted_models, strict=True))

    test_forecasts = forecast(models, training_set.visits_of(TEST))
    forecasts = materialize(test_forecasts.drop(*feature_columns(training_set.visits)))
    scored = with_columns(forecasts, actual="actual_minutes")
    documents = {
        "settings": settings.to_document(),
        "features": training_set.encoding.features,
        "split_sizes": training_set.sizes,
    }
    tables = {"forecasts": forecasts}
    if MEAN in models:
        scored = evaluation.pair_with_actual(scored)
        documents["feature_importance"] = models[MEAN].split_counts()
        if save_residuals:
            tables |= _build_residual_tables(scored)
    documents["metrics"] = compute_metrics(scored)
    log.info("test metrics: %s", documents["metrics"])

    store = get_run_store(warehouse, kind or settings.features.mode)
    return TrainingResult(models, store.save(models, documents, tables), forecasts)


def compute_metrics(scored: DataFrame) -> dict[str, Any]:
    """Compute regression and interval metrics, skipping any whose input columns are missing."""
    metric_dfs = []
    if "predicted" in scored.columns:
        metric_dfs.append(evaluation.regression_metrics(scored, "split"))
    if set(evaluation.BOUNDS) <= set(scored.columns):
        metric_dfs.append(evaluation.interval_metrics(scored, "split"))
    results = run_concurrently(
        scored.sparkSession, *(df.drop("split").collect for df in metric_dfs)
    )
    return {name: value for (row,) in results for name, value in row.asDict().items()}


def _build_residual_tables(scored: DataFrame) -> dict[str, DataFrame]:
    """Build the tables for the residual and predicted-vs-actual plots."""
    pairs = scored.select("split", *schemas.VISIT_KEY, "actual", "predicted")
    histogram, summary, sample = run_concurrently(
        scored.sparkSession,
        lambda: evaluation.residual_histogram(scored, "split"),
        lambda: evaluation.residual_summary(scored, "split"),
        lambda: evaluation.sample_forecasts(
            pairs, "split", identity=", ".join(schemas.VISIT_KEY)
        ),
    )
    return {
        "residual_histogram": histogram,
        "residual_summary": summary,
        "sample": sample,
    }


def run_training(warehouse: Warehouse, settings: Settings = DEFAULTS) -> TrainingResult:
    """Train all four models from the stored clean dataset and save the run with residual tables."""
    visits = build_visit_features(warehouse, settings)
    return train(warehouse, visits, settings, save_residuals=True)


def score_latest(warehouse: Warehouse, visits: DataFrame, kind: str) -> DataFrame:
    """Score ``visits`` with the latest run of ``kind``, then write and return the forecasts.

    Only the run's own artifacts are used, so delays are capped as they were during training.
    """
    run = get_run_store(warehouse, kind).latest()
    training_settings = Settings.from_document(run.document("settings")).training
    warehouse.forecasts.overwrite(
        forecast({MEAN: run.model()}, with_split(visits, training_settings))
    )
    log.info("scored visits with %s", run.run_id)
    return warehouse.forecasts.read()


def explain_latest(warehouse: Warehouse, visits: DataFrame, kind: str) -> DataFrame:
    """Compute and write Shapley values for ``visits`` using the latest run.

    Returns the mean absolute contribution of each feature.
    """
    run = get_run_store(warehouse, kind).latest()
    contributions = explain(run.model(), visits)
    table = warehouse.table("explanations", contributions.schema)
    table.overwrite(contributions)
    return summarize(
        table.read(), ["feature"], mean_abs_contribution="avg(abs(contribution))"
    )


def export_trees(
    warehouse: Warehouse, visits: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Fit the mean model and export it as a portable node table for scoring in other tools.

    Row subsampling is disabled so each tree's nodes can be checked against the full training set.
    Returns the stored table after validating that it reproduces the model's predictions for all
    visits.
    """
    settings = settings.override(trees={"subsample": 1.0, "recheck_missing": True})
    training_set = TrainingSet.of(visits, settings)
    model = fit_mean_model(training_set.examples, settings)
    run = get_run_store(warehouse, EXPORT_KIND).save(
        {},
        {"settings": settings.to_document(), "features": asdict(training_set.encoding)},
        {
            "nodes": create_small_df(
                warehouse.spark,
                model.to_nodes(training_set.examples.count),
                NODE_SCHEMA,
            )
        },
    )

    nodes = warehouse.spark.read.schema(NODE_SCHEMA).parquet(
        (run.folder / "nodes").path
    )
    reloaded = Ensemble.from_nodes(
        FeatureEncoding(**run.document("features")), nodes.toArrow().to_pylist()
    )
    diffs = with_columns(
        training_set.visits,
        gap=model.output(training_set.visits) - reloaded.output(training_set.visits),
    )
    max_abs_diff = summarize(diffs, gap="max(abs(gap))").first()["gap"]
    if max_abs_diff > 1e-9:
        raise ValidationError(
            f"the nodes of {run.run_id} forecast up to {max_abs_diff} off the model"
        )
    return nodes
