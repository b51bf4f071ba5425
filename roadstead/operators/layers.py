"""The gold, merged and clean layers, composed from the other operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from roadstead import schemas
from roadstead.frames import break_codegen_stage, with_columns
from roadstead.functions.clock import hour_key
from roadstead.functions.numbers import clip, null_above
from roadstead.operators.congestion import (
    join_hourly_metrics,
    compute_port_state_from_tracks,
)
from roadstead.operators.imputation import IMPUTED_COLUMNS, impute_tracks, missing_flags
from roadstead.operators.joins import LookupTable
from roadstead.operators.kinematics import acceleration, dwell, mooring_transition
from roadstead.operators.ping_features import (
    with_approach,
    with_calendar,
    with_geometry,
)
from roadstead.operators.tracks import Tracks
from roadstead.operators.visits import visit_delay
from roadstead.runtime import run_concurrently
from roadstead.settings import DEFAULTS, Rules, Settings

# The report columns, beside the key, that ``enrich`` needs. It carries any others along.
MEASURED_COLUMNS = ("latitude", "longitude", "vessel_type", "status", *IMPUTED_COLUMNS)


def build_gold_tracks(
    pings: DataFrame,
    settings: Settings = DEFAULTS,
    scope: Sequence[str] = (),
    precedence: Sequence[str] = (),
    fill: Sequence[str] = IMPUTED_COLUMNS,
) -> Tracks:
    """Tracks with all that gold measures. They read ``pings`` once and shuffle them once."""
    rules = settings.rules
    measures = [
        acceleration(rules),
        dwell(rules),
        visit_delay(settings),
        mooring_transition(),
    ]
    flags = missing_flags(fill)
    return Tracks(
        pings, rules, [flags, *measures], fill, scope, precedence, stored=True
    )


def with_ping_features(silver: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Add the gold columns that follow from a filled ping alone."""
    timed = with_calendar(with_geometry(silver), settings.rules.calendar_zone)
    return with_approach(timed, settings)


def enrich(
    tracks: Tracks, settings: Settings = DEFAULTS, describes: bool = True
) -> DataFrame:
    """The pings of ``gold_tracks`` with every gold column, and by-products that gold does not keep.

    Medians, hourly port state and what segments inherit come from passes over a few stored columns.
    Unless it ``describes``, that is left to the caller, and position, speed and status will do.
    """
    silver = break_codegen_stage(impute_tracks(tracks))
    hour = hour_key("base_date_time")
    described, port_state = run_concurrently(
        silver.sparkSession,
        lambda: (
            with_ping_features(silver, settings)
            if describes
            else with_columns(silver, hour_key=hour)
        ),
        lambda: LookupTable.of(compute_port_state_from_tracks(tracks)),
    )
    enriched = port_state.attach_to(described, [*tracks.scope, "hour_key"])
    return with_columns(enriched, time_in_zone_hours="ship_dwell_hours")


def to_gold(pings: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """The 48 gold columns, one row per bronze ping."""
    return schemas.project(
        enrich(build_gold_tracks(pings, settings), settings), schemas.GOLD
    )


def to_merged(gold: DataFrame, weather: DataFrame) -> DataFrame:
    """Gold with the six measures of its hour. ``weather`` must have one row per hour at most."""
    return schemas.project(join_hourly_metrics(gold, weather), schemas.MERGED)


def limit_outliers(pings: DataFrame, rules: Rules = DEFAULTS.rules) -> DataFrame:
    """Clip accelerations, and remove the label of lay-ups that only look like very long waits."""
    return with_columns(
        pings,
        acceleration=clip(
            "acceleration", -rules.max_acceleration, rules.max_acceleration
        ),
        delay_minutes=null_above("delay_minutes", rules.max_delay_minutes),
    )


def restart_dwell(pings: DataFrame, rules: Rules = DEFAULTS.rules) -> DataFrame:
    """Make ``time_in_zone_hours`` count per visit, reusing ``visit_dwell_hours`` if present."""
    measured = pings
    if "visit_dwell_hours" not in pings.columns:
        measured = Tracks(pings, rules, [dwell(rules)], wide=True).pings()
    return with_columns(measured, time_in_zone_hours="visit_dwell_hours")


def to_clean(merged: DataFrame, rules: Rules = DEFAULTS.rules) -> DataFrame:
    """The 53 clean columns. Cleaning them again changes nothing."""
    return schemas.project(
        restart_dwell(limit_outliers(merged, rules), rules), schemas.CLEAN
    )
