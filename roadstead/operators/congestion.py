"""Port congestion metrics at hourly and per-second granularity."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from roadstead.frames import with_columns, union_by_name, summarize
from roadstead.functions.clock import hour_key
from roadstead.functions.numbers import null_above
from roadstead.functions.vessel import AT_ANCHOR, MOORED
from roadstead.operators.joins import LookupTable
from roadstead.operators.kinematics import mooring_transition
from roadstead.operators.ordering import with_rolling_aggregates
from roadstead.operators.tracks import Tracks
from roadstead.runtime import materialize, get_shuffle_partitions
from roadstead.schemas import PING_KEY
from roadstead.settings import DEFAULTS, Rules

RECENT_WAIT_HOURS = 24


def _aggregate_by_hour(
    ship_hours: DataFrame, scope: Sequence[str], *flag_columns: str
) -> DataFrame:
    """Compute the hourly ping count, ship count, mean speed and count of ships with each flag.

    Pre-aggregating to ship-hours gives exact counts without a distinct aggregate for each one.
    """
    return summarize(
        ship_hours,
        [*scope, "hour_key"],
        pings="sum(pings)",
        ship_density="count(*)",
        mean_speed="try_divide(sum(knots), sum(speeds))",
        **{name: f"count_if({name})" for name in flag_columns},
    )


def compute_hourly_port_state(
    pings: DataFrame, rules: Rules = DEFAULTS.rules
) -> DataFrame:
    """Aggregate bronze pings by hour: ships present, mean filled speed and newly moored ships."""
    projected = pings.select(*PING_KEY, "sog", "status")
    return compute_port_state_from_tracks(
        Tracks(projected, rules, [mooring_transition()], ["sog"], stored=True)
    )


def compute_port_state_from_tracks(tracks: Tracks) -> DataFrame:
    """Like ``compute_hourly_port_state``, but from tracks that include ``mooring_transition``.

    An hour never spans segments, so carried-over state is joined to ship-hours rather than pings.
    """
    max_speed = tracks.rules.max_speed_knots
    pings = with_columns(
        tracks.running,
        hour_key=hour_key("base_date_time"),
        sog=null_above("heard_sog", max_speed),
    )
    ship_hours = summarize(
        pings,
        [*tracks.segment_key, "hour_key"],
        pings="count(*)",
        own_knots="coalesce(sum(sog), 0)",
        own_speeds="count(sog)",
        unheard="count_if(heard_sog IS NULL)",
        turns_moored=f"bool_or(status = {MOORED} AND previous_status != {MOORED})",
        opens_moored=f"bool_or(status = {MOORED} AND inner_gap IS NULL)",
    )
    ship_hours = with_columns(
        with_columns(
            tracks.inherit(ship_hours), opening_sog=null_above("opening_sog", max_speed)
        ),
        knots="own_knots + coalesce(unheard * opening_sog, 0)",
        speeds="own_speeds + nvl2(opening_sog, unheard, 0)",
        port_throughput=f"turns_moored OR opens_moored AND opening_status != {MOORED}",
    )
    hourly_metrics = _aggregate_by_hour(ship_hours, tracks.scope, "port_throughput")
    return hourly_metrics.drop("pings").withColumnRenamed(
        "mean_speed", "avg_port_speed"
    )


def compute_reported_port_state(
    pings: DataFrame, rules: Rules = DEFAULTS.rules
) -> DataFrame:
    """Compute hourly metrics without forward fill, so each hour depends only on its own pings."""
    valid_speed = null_above("sog", rules.max_speed_knots)
    ship_hours = summarize(
        with_columns(pings, hour_key=hour_key("base_date_time"), sog=valid_speed),
        ["mmsi", "hour_key"],
        pings="count(*)",
        knots="sum(sog)",
        speeds="count(sog)",
        ships_at_anchor=f"bool_or(status = {AT_ANCHOR})",
        ships_moored=f"bool_or(status = {MOORED})",
    )
    hourly_metrics = _aggregate_by_hour(
        ship_hours, (), "ships_at_anchor", "ships_moored"
    )
    return hourly_metrics.withColumnRenamed("mean_speed", "avg_reported_speed")


def join_hourly_metrics(
    pings: DataFrame, hourly_metrics: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Add ``hour_key`` to each ping and left join that hour's metrics; null if unmatched."""
    keyed_pings = with_columns(pings, hour_key=hour_key("base_date_time"))
    return LookupTable.of(hourly_metrics).attach_to(keyed_pings, [*scope, "hour_key"])


def compute_hourly_recent_wait(visits: DataFrame) -> DataFrame:
    """Compute the mean wait per mooring hour and its rolling average over the previous 24 hours.

    The rolling average weights all hours with a mooring equally and excludes the current hour.
    """
    moorings = with_columns(
        visits.filter("t_moored IS NOT NULL"), moored_hour=hour_key("t_moored")
    )
    hourly_waits = summarize(
        moorings,
        ["moored_hour"],
        moored_visits="count(*)",
        mean_delay="avg(delay_minutes)",
    )
    indexed_waits = with_columns(
        hourly_waits, hour_no="unix_seconds(moored_hour) DIV 3600"
    )
    aggregates = {"avg_waiting_time_last_24h": ("avg(mean_delay)", RECENT_WAIT_HOURS)}
    return with_rolling_aggregates(indexed_waits, "hour_no", aggregates).drop("hour_no")


def with_recent_wait(pings: DataFrame, visits: DataFrame) -> DataFrame:
    """Add ``avg_waiting_time_last_24h`` to each ping; null for hours with no moorings."""
    hourly_waits = compute_hourly_recent_wait(visits)
    return join_hourly_metrics(
        pings,
        hourly_waits.selectExpr("moored_hour AS hour_key", "avg_waiting_time_last_24h"),
    )


def with_rolling_density(pings: DataFrame) -> DataFrame:
    """Add ``ships_last_hour``: the distinct ship count over the 3,600 seconds up to each ping.

    Within a clock hour, a ship is counted from its first ping onward, and also until its last ping
    from the previous hour leaves the window. This gives at most three deltas per ship and hour.
    Summing them per second and taking a running total per hour avoids a self-join on pings.
    """
    keyed_pings = with_columns(
        pings, second="unix_seconds(base_date_time)", hour="second - pmod(second, 3600)"
    )
    ship_hours = summarize(
        keyed_pings, ["mmsi", "hour"], first="min(second)", last="max(second)"
    )
    events = ship_hours.selectExpr(
        "mmsi",
        "stack(2, hour, first, NULL, hour + 3600, NULL, last + 3600) AS (hour, heard, lost)",
    )
    presence = summarize(events, ["mmsi", "hour"], heard="max(heard)", lost="max(lost)")
    deltas = presence.selectExpr("""stack(3,
            if(lost IS NULL, NULL, hour), 1,
            if(lost IS NULL, NULL, least(lost, heard)), -1,
            heard, 1
        ) AS (second, change)""").filter("second IS NOT NULL")

    ping_seconds = keyed_pings.selectExpr("second", "0 AS change")
    net_deltas = summarize(
        deltas.unionByName(ping_seconds), ["second"], change="sum(change)"
    )
    density = net_deltas.selectExpr(
        "timestamp_seconds(second) AS base_date_time",
        "sum(change) OVER (PARTITION BY floor(second / 3600) ORDER BY second) AS ships_last_hour",
    )
    return pings.join(density, "base_date_time", "left").select(
        *pings.columns, "ships_last_hour"
    )


def compute_hourly_waiting_queue(visits: DataFrame) -> DataFrame:
    """Snapshot active visits, those waiting to moor and their elapsed wait at each full hour."""
    visit_spans = with_columns(
        visits,
        entered="unix_seconds(t_enter)",
        first_hour="ceil(entered / 3600)",
        last_hour="floor(unix_seconds(t_last) / 3600)",
        moored_hour="ceil(unix_seconds(t_moored) / 3600)",
    )
    # Pre-aggregate visits that span the same full hours so each cohort is exploded only once.
    cohorts = materialize(
        summarize(
            visit_spans,
            ["first_hour", "last_hour", "moored_hour"],
            visits="count(*)",
            earliest="min(entered)",
            head_start="sum(first_hour * 3600 - entered)",
        )
    )
    hour_range = summarize(
        cohorts, first_hour="floor(min(earliest) / 3600)", last_hour="max(last_hour)"
    )
    cohort_hours = (
        union_by_name([cohorts, hour_range])
        .filter("first_hour <= last_hour")
        .repartition(
            get_shuffle_partitions(visits.sparkSession), "first_hour", "last_hour"
        )
        .selectExpr("*", "explode(sequence(first_hour, last_hour)) AS hour_no")
    )
    waiting_filter = "FILTER (WHERE hour_no < moored_hour)"
    wait_seconds = "head_start + visits * (hour_no - first_hour) * 3600"
    return summarize(
        with_columns(cohort_hours, hour_key="timestamp_seconds(hour_no * 3600)"),
        ["hour_key"],
        ships_present="coalesce(sum(visits), 0)",
        ships_waiting=f"coalesce(sum(visits) {waiting_filter}, 0)",
        avg_waited_minutes=f"sum({wait_seconds}) {waiting_filter} / sum(visits) {waiting_filter} / 60",
        max_waited_minutes=f"max(hour_no * 3600 - earliest) {waiting_filter} / 60",
    )
