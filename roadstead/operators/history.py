"""Lag and rolling-window features derived from earlier visits.

The input is one row per labeled visit, with ``arrival_time`` and ``delay_minutes``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from roadstead.frames import with_columns
from roadstead.operators.ordering import with_rolling_aggregates, with_running_totals
from roadstead.settings import DEFAULTS

ARRIVAL_ORDER = ("arrival_time", "mmsi", "visit_id")

# Lookback window sizes, in visits unless the name specifies hours.
ROLLING_DELAY_WINDOW_SIZES = (5, 10, 20)
VOLATILITY_WINDOW_SIZE = 10
VOLATILITY_MIN_VISITS = 3
DENSITY_TREND_WINDOW_SIZE = 5
VESSEL_TYPE_WINDOW_SIZE = 50
RECENT_ARRIVAL_HOURS = (24, 48)


def with_arrival_counts(
    visits: DataFrame, limit: int = DEFAULTS.features.max_recent_arrivals
) -> DataFrame:
    """Add ``arrival_no``, the port-wide arrival sequence number, and counts of recent arrivals.

    ``all_arrivals_<n>h`` counts the earlier visits that arrived at most n hours before, and
    ``arrivals_<n>h`` caps that count at ``limit``. Each visit increments a running total on arrival
    and decrements it n hours and one second later, so the cost is independent of traffic density.
    """
    hour_offsets = ", ".join(str(hours) for hours in (0, *RECENT_ARRIVAL_HOURS))
    events = visits.selectExpr(
        "struct(*) AS visit", f"explode(array({hour_offsets})) AS age"
    ).selectExpr(
        "unix_seconds(visit.arrival_time) + if(age = 0, 0, age * 3600 + 1) AS second",
        "age = 0 AS arrives",
        "age",
        "visit.mmsi",
        "visit.visit_id",
        "if(age = 0, visit, NULL) AS visit",
    )
    totals = with_running_totals(
        events,
        ["second", "arrives", "mmsi", "visit_id"],
        arrival_no="int(arrives)",
        **{
            f"within_{n}h": f"int(arrives) - int(age = {n})"
            for n in RECENT_ARRIVAL_HOURS
        },
    )
    return totals.filter("arrives").selectExpr(
        "visit.*",
        "arrival_no",
        *(
            f"int(least(within_{n}h - 1, {limit})) AS arrivals_{n}h"
            for n in RECENT_ARRIVAL_HOURS
        ),
        *(f"within_{n}h - 1 AS all_arrivals_{n}h" for n in RECENT_ARRIVAL_HOURS),
    )


def with_port_history(visits: DataFrame, density: str) -> DataFrame:
    """Add the delay mean and standard deviation, and the mean ``density``, over recent arrivals.

    Includes earlier arrivals that were still waiting; ``with_known_delays`` avoids this leakage.
    """
    if "arrival_no" not in visits.columns:
        visits = with_running_totals(visits, ARRIVAL_ORDER, arrival_no="1")
    aggregates = {
        f"rolling_delay_{n}": ("avg(delay_minutes)", n)
        for n in ROLLING_DELAY_WINDOW_SIZES
    }
    aggregates["rolling_delay_std_10"] = (
        "stddev_samp(delay_minutes)",
        VOLATILITY_WINDOW_SIZE,
    )
    aggregates["recent_density_trend"] = (f"avg({density})", DENSITY_TREND_WINDOW_SIZE)
    volatility = f"if(arrival_no > {VOLATILITY_MIN_VISITS}, rolling_delay_std_10, NULL)"
    return with_columns(
        with_rolling_aggregates(visits, "arrival_no", aggregates),
        rolling_delay_std_10=volatility,
    )


def with_ship_and_type_history(visits: DataFrame) -> DataFrame:
    """Add the rolling mean delay for the visit's vessel type and the ship's previous delay."""
    ranked = with_running_totals(visits, ["vessel_type", *ARRIVAL_ORDER], place="1")
    aggregates = {
        "vessel_type_avg_delay": ("avg(delay_minutes)", VESSEL_TYPE_WINDOW_SIZE)
    }
    with_type_avg = with_rolling_aggregates(
        ranked, "place", aggregates, within=["vessel_type"]
    ).drop("place")
    # The minimum gap between visits bounds the visits per ship, so window partitions stay small.
    ship_window = "OVER (PARTITION BY mmsi ORDER BY arrival_time, visit_id)"
    return with_columns(
        with_type_avg, prev_ship_delay=f"lag(delay_minutes) {ship_window}"
    )


def with_known_delays(visits: DataFrame) -> DataFrame:
    """Add ``known_visits`` and rolling means of the waits that ended before each arrival."""
    events = visits.selectExpr(
        "*", "stack(2, arrival_time, false, t_moored, true) AS (instant, moors)"
    )
    totals = with_running_totals(
        events, ["instant", "moors", "mmsi", "visit_id"], known_visits="int(moors)"
    )
    aggregates = {
        f"known_delay_{n}": ("avg(delay_minutes)", n)
        for n in ROLLING_DELAY_WINDOW_SIZES
    }
    known_delays = with_rolling_aggregates(
        totals.filter("moors"), "known_visits", aggregates, include_own=True
    )
    arrivals = totals.filter("NOT moors").drop("instant", "moors")
    return arrivals.join(
        known_delays.select("known_visits", *aggregates), "known_visits", "left"
    )
