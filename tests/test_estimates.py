"""Sketches and samples match the exact results within their documented error bounds."""

import numpy as np
import pytest
from pytest import approx

from roadstead.models.evaluation import sample_forecasts
from roadstead.queries import evaluation, pings, quality, visits
from roadstead.reports.profiles import NUMERIC_GOLD_FEATURES, QUARTILES
from roadstead.reports.traffic import approximate_ship_counts
from tests.builders import records
from tests.comparing import assert_same_rows, run_reference_query, open_archive

RANK_ERROR = 0.001


@pytest.fixture(scope="module")
def folder(data_dir):
    return str(data_dir / "sf0.01")


def assert_approx_quantile(estimate, values, probability):
    values = values.dropna().to_numpy()
    if not len(values):
        assert estimate is None
        return
    assert estimate in values
    assert (values < estimate).mean() <= probability + RANK_ERROR
    assert (values <= estimate).mean() >= probability - RANK_ERROR


def test_medians_by_vessel_type(spark, folder):
    bronze = run_reference_query("bronze_pings", folder).to_pandas()
    results = records(pings.approx_type_medians(spark, folder), "vessel_type")
    for row, (_, group) in zip(results, bronze.groupby("vessel_type"), strict=True):
        assert row["pings"] == len(group)
        assert_approx_quantile(row["median_draft"], group.draft, 0.5)
        assert_approx_quantile(row["median_length"], group.length, 0.5)
        assert_approx_quantile(
            row["median_width"], group.width[group.length.notna()], 0.5
        )


def test_numeric_profile(spark, folder):
    gold = run_reference_query("gold_pings", folder).to_pandas()
    results = records(quality.approx_numeric_profile(spark, folder))
    assert {row["column_name"] for row in results} == set(NUMERIC_GOLD_FEATURES)
    for row in results:
        values = gold[row["column_name"]]
        exact_stats = [
            row[name]
            for name in ("value_count", "min_value", "max_value", "mean", "stddev")
        ]
        assert exact_stats == approx(
            list(values.agg(["count", "min", "max", "mean", "std"])), abs=1e-7
        )
        for name, probability in QUARTILES.items():
            assert_approx_quantile(np.round(row[name], 7), values.round(7), probability)


def test_visit_delay_distribution(spark, folder):
    delays = run_reference_query("visit_delays", folder).to_pandas().delay_minutes
    (row,) = records(visits.approx_visit_delay_stats(spark, folder))
    assert (row["visits"], row["avg_delay"]) == approx((delays.count(), delays.mean()))
    for name, probability in {**QUARTILES, "q95": 0.95}.items():
        assert_approx_quantile(row[name], delays, probability)


def test_ship_counts_per_period(spark, folder):
    with open_archive(folder) as connection:
        exact_counts = connection.sql(
            """SELECT period, count(*), count(DISTINCT mmsi)
            FROM (SELECT mmsi, base_date_time::VARCHAR AS time,
                         unnest([time[:10], time[:7], time[:4], 'all']) AS period FROM ais_pings)
            WHERE mmsi IS NOT NULL AND time IS NOT NULL GROUP BY period ORDER BY period"""
        ).fetchall()
    results = records(quality.approx_ship_counts(spark, folder), "period")
    for row, (period, n_reports, n_ships) in zip(results, exact_counts, strict=True):
        assert (row["period"], row["reports"]) == (period, n_reports)
        assert row["approx_ships"] == approx(n_ships, rel=0.05, abs=2)


def test_high_cardinality_ship_count_is_accurate_and_ignores_duplicates(spark):
    feed = spark.range(200_000).selectExpr(
        "id AS mmsi", "timestamp_seconds(id) AS base_date_time"
    )
    baseline_counts = approximate_ship_counts(feed).drop("reports")
    assert_same_rows(
        approximate_ship_counts(feed.union(feed).repartition(3)).drop("reports"),
        baseline_counts,
    )
    assert baseline_counts.where("level = 'all'").first()["approx_ships"] == approx(
        200_000, rel=0.05
    )


def test_sampling_keeps_all_rows_of_small_runs(spark, archive):
    sample = evaluation.sample_forecasts(spark, archive)
    assert_same_rows(
        sample,
        run_reference_query("forecasts_in_minutes", archive).select(sample.columns),
    )


@pytest.mark.usefixtures("as_if_large")
def test_sample_has_exact_size_and_is_uniform_and_deterministic(spark):
    forecasts = spark.range(300_000).selectExpr(
        "id AS forecast_id", "int(id < 40) AS run_id"
    )
    sample = sample_forecasts(forecasts, size=5000)
    sample_pdf = sample.toPandas()
    assert sample_pdf.groupby("run_id").forecast_id.nunique().to_dict() == {
        0: 5000,
        1: 40,
    }
    assert np.histogram(sample_pdf.forecast_id, 4, (0, 300_000))[0] == approx(
        [1260] * 4, rel=0.1
    )
    assert_same_rows(sample_forecasts(forecasts.repartition(5), size=5000), sample)
