"""Models learn a synthetic signal, never train on test visits, and round-trip through storage."""

import json
import math

import numpy as np
import pandas as pd
import pytest
from pytest import approx

from roadstead import DEFAULTS, MissingDatasetError, Settings, ValidationError
from roadstead.frames import with_columns, create_small_df
from roadstead.functions.delay import QUANTILE_LEVELS
from roadstead.models.boosting import search
from roadstead.models.selection import CorrelationMatrix, compute_feature_correlations
from roadstead.models.splits import with_split
from roadstead.plans import training
from roadstead.runtime import materialize
from roadstead.schemas import BOOLEAN, DOUBLE, LABELED_VISIT, STRING, struct
from roadstead.sources.warehouse import Warehouse
from tests.builders import DAY, timestamp_at, column, records

SMALL_MODEL_SETTINGS = DEFAULTS.override(
    trees={
        "max_trees": 30,
        "max_depth": 3,
        "learning_rate": 0.1,
        "min_child_samples": 30,
    }
)


@pytest.fixture(scope="module")
def visits(spark):
    """Synthetic visits whose log delay rises with ``queue``, the far quay and a null ``draft``."""
    rng = np.random.default_rng(0)
    rows = []
    for mmsi in range(2400):
        queue = rng.random()
        quay = str(rng.choice(["near", "far", "old"]))
        draft = None if rng.random() < 0.3 else rng.random()
        log_delay = (
            3 + 2 * queue + (quay == "far") + (draft is None) + rng.normal(0, 0.3)
        )
        rows.append(
            {
                "mmsi": mmsi,
                "visit_id": 1,
                "arrival_time": timestamp_at(int(rng.integers(-280 * DAY, 480 * DAY))),
                "delay_minutes": math.expm1(log_delay),
                "queue": queue,
                "queue_again": 2 * queue,
                "draft": draft,
                "quay": quay,
                "noise": bool(rng.integers(2)),
            }
        )
    features = struct(
        queue=DOUBLE, queue_again=DOUBLE, draft=DOUBLE, quay=STRING, noise=BOOLEAN
    )
    return materialize(
        create_small_df(spark, rows, struct(LABELED_VISIT, features, unknown=DOUBLE))
    )


@pytest.fixture(scope="module")
def store(spark):
    return Warehouse.temporary(spark)


@pytest.fixture(scope="module")
def trained(store, visits):
    return training.train(store, visits, SMALL_MODEL_SETTINGS, save_residuals=True)


@pytest.mark.usefixtures("as_if_large")
def test_correlations_are_pairwise_and_stable_with_large_offsets(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=600)
    pdf = pd.DataFrame({"a": x + 1e8, "b": x + rng.normal(size=600), "c": 0.1, "d": -x})
    pdf.loc[:200, "b"] = None
    pdf.loc[201:, "d"] = 0.3
    actual_df = compute_feature_correlations(
        spark.createDataFrame(pdf).repartition(5), list(pdf)
    )
    expected_matrix = (pdf - pdf.median()).corr().abs()
    for row in records(actual_df):
        expected = expected_matrix.loc[row["feature_a"], row["feature_b"]]
        assert row["abs_corr"] == (
            None if math.isnan(expected) else approx(expected, abs=1e-7)
        )


def test_prune_drops_features_correlated_with_already_dropped_features():
    pairs = {
        "ab": 0.96,
        "bc": 0.97,
        "cd": 0.9,
        "ac": 0.9,
        "a": 1,
        "b": 1,
        "c": 1,
        "d": 1,
    }
    pairs |= {"ad": 0.1, "bd": 0.2}
    matrix = CorrelationMatrix(
        {frozenset(pair): value for pair, value in pairs.items()}
    )
    assert matrix.prune([*"abcd", "constant"], 0.95) == ["a", "d", "constant"]


@pytest.mark.parametrize(("name", "level"), QUANTILE_LEVELS.items())
def test_quantile_models_are_calibrated_and_beat_constant_baseline(
    trained, name, level
):
    test_pdf = trained.forecasts.toPandas()

    def pinball(predicted):
        residuals = test_pdf.target_log - predicted
        return np.maximum(level * residuals, (level - 1) * residuals).mean()

    assert (test_pdf.actual_minutes <= test_pdf[name]).mean() == approx(level, abs=0.07)
    assert pinball(np.log1p(test_pdf[name])) < 0.7 * pinball(
        test_pdf.target_log.quantile(level)
    )


def test_saved_run_contains_models_settings_and_metrics(spark, trained):
    run = trained.run
    test_pdf = trained.forecasts.toPandas()
    assert {name: run.model(name) for name in trained.models} == trained.models
    assert Settings.from_document(run.document("settings")) == SMALL_MODEL_SETTINGS
    assert run.document("split_sizes")["test"] == len(test_pdf)

    errors = (test_pdf.actual_minutes - test_pdf.predicted_minutes).abs()
    in_interval = test_pdf.actual_minutes.between(test_pdf.p10, test_pdf.p90)
    metrics = run.document("metrics")
    assert (metrics["mae"], metrics["median_ae"]) == approx(
        (errors.mean(), errors.median())
    )
    assert metrics["coverage"] == approx(in_interval.mean())
    histogram_df = spark.read.parquet((run.folder / "residual_histogram").path)
    assert sum(column(histogram_df, "forecasts", "bin_no")) == len(test_pdf)


def test_scoring_uses_latest_complete_run_and_matches_features_by_name(
    store, visits, trained
):
    mode = SMALL_MODEL_SETTINGS.features.mode
    (
        training.get_run_store(store, mode).location / "run_99990101/settings.json"
    ).write_json({})
    reordered_df = with_columns(
        visits.select(*reversed(visits.columns)), extra="'anything'"
    )
    scored_df = training.score_latest(store, reordered_df, mode)
    assert scored_df.count() == visits.count()
    assert column(scored_df.where("split = 'test'"), "predicted_log", "mmsi") == column(
        trained.forecasts, "predicted_log", "mmsi"
    )
    with pytest.raises(ValidationError, match="absent: queue"):
        training.score_latest(store, visits.drop("queue"), mode)
    with pytest.raises(MissingDatasetError):
        training.score_latest(store, visits, "another kind")
