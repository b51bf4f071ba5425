"""Traffic volume reports by day, month, weekend or weekday, vessel type and status."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from roadstead.frames import with_columns, summarize
from roadstead.functions.clock import WEEKEND_DAYS, utc_date


def _with_ping_date(pings: DataFrame) -> DataFrame:
    return with_columns(pings, ping_date=utc_date("base_date_time"))


def day_coverage(pings: DataFrame) -> DataFrame:
    """List every UTC day from the first ping to the last, flagging days without pings."""
    daily_counts = summarize(
        _with_ping_date(pings),
        ["ping_date"],
        pings="count(*)",
        ships="count(DISTINCT mmsi)",
    )
    # With one row per day, the unpartitioned window is small enough for a single task.
    date_ranges = with_columns(
        daily_counts,
        until="coalesce(lead(ping_date) OVER (ORDER BY ping_date) - 1, ping_date)",
    )
    date_spine = date_ranges.selectExpr(
        "*", "explode(sequence(0, datediff(until, ping_date))) AS later"
    )
    return date_spine.selectExpr(
        "date_add(ping_date, later) AS ping_date",
        "if(later = 0, pings, 0) AS pings",
        "if(later = 0, ships, 0) AS ships",
        "later > 0 AS is_missing",
    )


def daily_volume(gold: DataFrame) -> DataFrame:
    """Compute ping and ship counts and ping-weighted mean speed and density per UTC day."""
    return summarize(
        _with_ping_date(gold),
        ["ping_date"],
        pings="count(*)",
        ships="count(DISTINCT mmsi)",
        avg_sog="avg(sog)",
        avg_density="avg(ship_density)",
    )


def monthly_volume(silver: DataFrame) -> DataFrame:
    """Compute ping, ship and day counts and mean speed by month of the year, across all years."""
    daily_ship_totals = summarize(
        _with_ping_date(silver),
        ["mmsi", "ping_date"],
        pings="count(*)",
        knots="sum(sog)",
        speeds="count(sog)",
    )
    return summarize(
        with_columns(daily_ship_totals, month="month(ping_date)"),
        ["month"],
        pings="sum(pings)",
        ships="count(DISTINCT mmsi)",
        days="count(DISTINCT ping_date)",
        avg_sog="try_divide(sum(knots), sum(speeds))",
    )


def weekend_comparison(gold: DataFrame) -> DataFrame:
    """Compare ping count, mean density and mean speed between UTC weekends and weekdays."""
    return summarize(
        with_columns(
            _with_ping_date(gold), is_weekend=f"dayofweek(ping_date) IN {WEEKEND_DAYS}"
        ),
        ["is_weekend"],
        pings="count(*)",
        avg_density="avg(ship_density)",
        avg_sog="avg(sog)",
    )


def vessel_type_summary(silver: DataFrame) -> DataFrame:
    """Compute ship and ping counts and ping-weighted mean speed and size per vessel type."""
    avg_exprs = {f"avg_{name}": f"avg({name})" for name in ("sog", "length", "draft")}
    return summarize(
        silver,
        ["vessel_type"],
        ships="count(DISTINCT mmsi)",
        pings="count(*)",
        **avg_exprs,
    )


def status_counts(pings: DataFrame) -> DataFrame:
    """Count pings per navigation status, ranked by descending frequency."""
    rank_expr = "row_number() OVER (ORDER BY pings DESC, status ASC NULLS LAST)"
    return summarize(pings, ["status"], pings="count(*)").selectExpr(
        f"{rank_expr} AS place", "*"
    )


def get_top_n_rows(df: DataFrame, order: Sequence[str], n: int) -> DataFrame:
    """Return the first ``n`` rows sorted ascending by ``order``, with row numbers in ``place``."""
    rank_expr = f"row_number() OVER (ORDER BY {', '.join(order)})"
    return df.orderBy(*order).limit(n).selectExpr(f"{rank_expr} AS place", "*")


def approximate_ship_counts(feed: DataFrame) -> DataFrame:
    """Count reports and estimate distinct ships per UTC day, month, year and overall.

    One theta sketch is built per day, and these are merged for longer periods. A sketch keeps the
    2^14 lowest hashes, so it has about 1% error and is unaffected by duplicates or row order.
    """
    daily_sketches = summarize(
        _with_ping_date(feed.filter("mmsi IS NOT NULL AND base_date_time IS NOT NULL")),
        ["ping_date"],
        reports="count(*)",
        ships="theta_sketch_agg(mmsi, 14)",
    )
    period_sketches = with_columns(daily_sketches, day="string(ping_date)").selectExpr(
        "reports",
        "ships",
        """stack(4,
            'day', day,
            'month', substring_index(day, '-', 2),
            'year', substring_index(day, '-', 1),
            'all', 'all'
        ) AS (level, period)""",
    )
    return summarize(
        period_sketches,
        ["level", "period"],
        reports="sum(reports)",
        approx_ships="theta_sketch_estimate(theta_union_agg(ships, 14))",
    )
