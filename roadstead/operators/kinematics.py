"""Track measures of a ship's movement. Pass them to ``Tracks`` or to ``impute``."""

from __future__ import annotations

from collections.abc import Sequence

from roadstead.functions.numbers import null_above
from roadstead.functions.vessel import MOORED
from roadstead.operators.tracks import (
    TRACK_WINDOW,
    VISIT_WINDOW,
    SEGMENT_WINDOW,
    TrackMeasure,
)
from roadstead.settings import DEFAULTS, Rules


def acceleration(rules: Rules = DEFAULTS.rules) -> TrackMeasure:
    """Build the measure for ``sog_smooth``, ``gap_seconds`` and ``acceleration`` (knots per hour).

    Speed is smoothed with a moving average that skips out-of-range values. Acceleration is null
    for gaps below the minimum interval, since dividing by a small gap would amplify noise.
    """
    window_size = rules.smoothing_pings
    lags = range(1, window_size + 1)
    sog_columns = ["heard_sog", *(f"heard_sog_{lag}" for lag in lags)]

    # Carry each segment's last speeds forward, latest first. Segments can be shorter than the
    # smoothing window, so look back over several of them.
    closing_sogs = ", ".join(
        f"coalesce(closing_sog_{lag}, opening_sog)" for lag in range(window_size)
    )
    carried_sogs = f"slice(array({closing_sogs}), 1, int(least(pings, {window_size})))"
    earlier_sogs = [
        f"coalesce(lag({carried_sogs}, {lag}) {TRACK_WINDOW}, array())" for lag in lags
    ]

    lagged_speeds = {}
    for lag, name in enumerate(sog_columns):
        segment_sog = f"coalesce({name}, opening_sog)"
        inherited_sog = f"get(earlier_sogs, {lag} - ping_no)"
        speed = f"if(ping_no > {lag}, {segment_sog}, {inherited_sog})"
        lagged_speeds[f"sog_{lag}_ago"] = null_above(speed, rules.max_speed_knots)
    current_avg = _mean([*lagged_speeds][:-1])
    previous_avg = _mean([*lagged_speeds][1:])
    gap = "coalesce(inner_gap, opening_gap)"
    valid_gap = f"if({gap} >= {rules.min_interval_seconds}, {gap}, NULL)"
    return TrackMeasure(
        running={
            "ping_no": f"row_number() {SEGMENT_WINDOW}",
            **{
                sog_columns[lag]: f"lag(heard_sog, {lag}) {SEGMENT_WINDOW}"
                for lag in lags
            },
        },
        summary={
            f"closing_sog_{lag}": f"max_by({sog_columns[lag]}, second)"
            for lag in range(window_size)
        },
        inherited={
            "earlier_sogs": f"slice(concat({', '.join(earlier_sogs)}), 1, {window_size})"
        },
        combined=lagged_speeds,
        output={
            "sog_smooth": current_avg,
            "gap_seconds": gap,
            "acceleration": f"({current_avg} - {previous_avg}) / ({valid_gap} / 3600)",
        },
    )


def _mean(columns: Sequence[str]) -> str:
    total = " + ".join(f"coalesce({name}, 0)" for name in reversed(columns))
    count = " + ".join(f"double({name} IS NOT NULL)" for name in columns)
    return f"try_divide({total}, {count})"


def dwell(rules: Rules = DEFAULTS.rules) -> TrackMeasure:
    """Build the measure for cumulative stationary time: ``ship_dwell_hours`` and ``visit_dwell_hours``.

    Each stationary ping adds the time since the previous ping. The ship total never resets, so it
    includes gaps between visits. The visit total starts at 0 and excludes gaps of at least
    ``visit_gap_seconds``.
    """
    below_threshold = f"< {rules.stationary_knots}"
    # Pings before a segment's first reported speed cannot be classified as stationary until
    # step 3 (see ``tracks``), so their time is accumulated separately from confirmed dwell time.
    confirmed_dwell = f"if(heard_sog {below_threshold}, coalesce(inner_gap, 0), 0)"
    pending_dwell = "if(heard_sog IS NULL, coalesce(inner_gap, 0), 0)"
    running_dwell = f"sure_so_far + if(opening_sog {below_threshold}, unsure_so_far, 0)"
    segment_dwell = (
        f"(sure_seconds + if(opening_sog {below_threshold}, unsure_seconds, 0))"
    )
    boundary_dwell = f"if(coalesce(entry_sog, opening_sog) {below_threshold}, coalesce(opening_gap, 0), 0)"
    visit_boundary_dwell = (
        f"if(opening_gap < {rules.visit_gap_seconds}, {boundary_dwell}, 0)"
    )
    return TrackMeasure(
        running={
            "sure_so_far": f"sum({confirmed_dwell}) {SEGMENT_WINDOW}",
            "unsure_so_far": f"sum({pending_dwell}) {SEGMENT_WINDOW}",
        },
        summary={
            "sure_seconds": f"sum({confirmed_dwell})",
            "unsure_seconds": f"sum({pending_dwell})",
            "entry_sog": "min_by(heard_sog, second)",
        },
        inherited={
            "ship_dwell_start": f"sum({boundary_dwell} + {segment_dwell}) {TRACK_WINDOW} - {segment_dwell}",
            "visit_dwell_start": f"sum({visit_boundary_dwell} + {segment_dwell}) {VISIT_WINDOW} - {segment_dwell}",
        },
        output={
            "ship_dwell_hours": f"(ship_dwell_start + {running_dwell}) / 3600",
            "visit_dwell_hours": f"(visit_dwell_start + {running_dwell}) / 3600",
        },
    )


def mooring_transition() -> TrackMeasure:
    """Build the measure for ``turned_moored``, which is true when a ship's status changes to moored."""
    previous_status = "if(inner_gap IS NULL, opening_status, previous_status)"
    is_transition = f"status = {MOORED} AND {previous_status} != {MOORED}"
    return TrackMeasure(
        running={"previous_status": f"lag(status) {SEGMENT_WINDOW}"},
        summary={"closing_status": "max_by(status, second)"},
        inherited={"opening_status": f"lag(closing_status) {TRACK_WINDOW}"},
        output={"turned_moored": f"coalesce({is_transition}, false)"},
    )
