"""Globally ordered operators match brute-force results across partition and block boundaries."""

import math
import random
from bisect import bisect_left
from fractions import Fraction
from itertools import accumulate
from statistics import fmean

import numpy as np
import pytest
from pytest import approx

from roadstead.frames import create_small_df
from roadstead.operators import congestion, history, quantiles
from roadstead.operators.ordering import (
    BLOCK_POSITIONS,
    with_rolling_aggregates,
    with_running_totals,
)
from roadstead.schemas import BIGINT, DOUBLE, LABELED_VISIT, STRING, TIMESTAMP, struct
from tests.builders import HOUR, timestamp_at, column, make_pings, records, report

pytestmark = pytest.mark.usefixtures("as_if_large")


def visits_of(spark, arrivals, delays):
    rows = (
        {
            "mmsi": mmsi,
            "visit_id": 1,
            "arrival_time": timestamp_at(second),
            "delay_minutes": delay,
            "t_moored": timestamp_at(second + 60 * delay),
        }
        for mmsi, (second, delay) in enumerate(zip(arrivals, delays, strict=True))
    )
    return create_small_df(spark, rows, struct(LABELED_VISIT, t_moored=TIMESTAMP))


def test_running_totals_continue_across_range_partitions(spark):
    df = spark.range(2000).selectExpr("id", "id % 7 - 3 AS amount")
    totals_df = with_running_totals(df, ["id"], total="amount")
    assert column(totals_df, "total", "id") == list(
        accumulate(n % 7 - 3 for n in range(2000))
    )
    assert with_running_totals(df.filter("id < 0"), ["id"], total="amount").count() == 0


def test_rolling_aggregates_span_blocks_and_skip_missing_positions(spark):
    positions = [n for n in range(-50, BLOCK_POSITIONS + 50) if n % 3]
    df = create_small_df(
        spark, [{"position": n} for n in positions], struct(position=BIGINT)
    )
    sums_df = with_rolling_aggregates(df, "position", {"recent": ("sum(position)", 24)})
    windows = [
        positions[bisect_left(positions, n - 24) : end]
        for end, n in enumerate(positions)
    ]
    assert column(sums_df, "recent", "position") == [
        sum(w) if w else None for w in windows
    ]


def test_arrival_counts_include_window_start_and_earlier_ties(spark):
    visits_df = visits_of(spark, [0, 0, 24 * HOUR, 49 * HOUR], [1.0] * 4)
    counts_df = history.with_arrival_counts(visits_df, limit=1)
    assert column(counts_df, "all_arrivals_24h", "mmsi") == [0, 1, 2, 0]
    assert column(counts_df, "all_arrivals_48h", "mmsi") == [0, 1, 2, 1]
    assert column(counts_df, "arrivals_48h", "mmsi") == [0, 1, 1, 1]


def test_port_history_excludes_current_visit(spark):
    visits_df = visits_of(spark, [0, 1, 2, 3], [10.0, 20.0, 30.0, 40.0])
    history_df = history.with_port_history(visits_df, density="delay_minutes")
    assert column(history_df, "rolling_delay_5", "mmsi") == [None, 10, 15, 20]
    assert column(history_df, "rolling_delay_std_10", "mmsi") == [None, None, None, 10]


def test_known_delays_include_only_visits_moored_before_arrival(spark):
    rng = random.Random(1)
    arrivals = [rng.randrange(40) * HOUR for _ in range(300)]
    delays = [rng.choice([0.0, 60.0, 90.0, 600.0]) for _ in arrivals]
    moorings = sorted(
        (a + 60 * d, mmsi, d) for mmsi, (a, d) in enumerate(zip(arrivals, delays))
    )

    actual = records(
        history.with_known_delays(visits_of(spark, arrivals, delays)), "mmsi"
    )
    for row, arrival in zip(actual, arrivals, strict=True):
        known_delays = [
            delay for moored_at, _, delay in moorings if moored_at < arrival
        ]
        assert row["known_visits"] == len(known_delays)
        assert row["known_delay_10"] == approx(
            fmean(known_delays[-10:]) if known_delays else None
        )


def test_rolling_density_counts_distinct_ships_in_last_hour(spark):
    rng = random.Random(2)
    seconds = [rng.randrange(60) * 900 + rng.randrange(2) for _ in range(300)]
    ping_keys = sorted({(rng.randrange(25), second) for second in seconds})
    pings_df = make_pings(spark, [report(second, mmsi) for mmsi, second in ping_keys])
    assert column(congestion.with_rolling_density(pings_df), "ships_last_hour") == [
        len({mmsi for mmsi, ts in ping_keys if 0 <= now - ts < HOUR})
        for _, now in ping_keys
    ]


def test_exact_quantiles_handle_edge_case_distributions(spark):
    rng = np.random.default_rng(3)
    groups = {
        "spread": rng.normal(size=1001) * 10.0 ** rng.integers(-30, 30, size=1001),
        "within one band": 1 + rng.random(500) * 1e-9,
        "mostly zero": np.append(np.zeros(300), [-0.0, -5e-324, 5e-324, 1e308]),
        "single": np.array([7.0]),
        "whole positions": np.arange(51.0),
    }
    rows = [
        {"name": name, "value": float(v)}
        for name, values in groups.items()
        for v in values
    ]
    rows += [{"name": "single", "value": None}, {"name": "no values", "value": None}]
    df = create_small_df(spark, rows, struct(name=STRING, value=DOUBLE))
    counts_df = quantiles.count_values(df, ["name"])
    percents = (0, 1, 29, 50, 99, 100)
    methods = (quantiles.nearest_rank, quantiles.covering_rank, quantiles.interpolated)
    specs = {
        f"{method.__name__}_{p}": method(p / 100)
        for method in methods
        for p in percents
    }

    actual = records(quantiles.compute_exact_quantiles(counts_df, ["name"], **specs))
    assert {row["name"] for row in actual} == set(groups)
    for row in actual:
        values = np.sort(groups[row["name"]])
        for percent in percents:
            level = Fraction(percent, 100)
            nearest_index = math.floor((len(values) - 1) * level + Fraction(1, 2))
            covering_index = max(math.ceil(len(values) * level) - 1, 0)
            assert row[f"nearest_rank_{percent}"] == values[nearest_index]
            assert row[f"covering_rank_{percent}"] == values[covering_index]
            interpolated = np.quantile(values, percent / 100)
            assert row[f"interpolated_{percent}"] == approx(
                interpolated, rel=1e-9, abs=0
            )
