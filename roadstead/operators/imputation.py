"""Imputation of missing report values for the silver layer."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from roadstead.frames import with_columns, union_by_name, summarize
from roadstead.functions.numbers import null_above
from roadstead.operators.joins import LookupTable
from roadstead.operators.quantiles import (
    SKETCH_ACCURACY,
    count_values,
    covering_rank,
    compute_exact_quantiles,
)
from roadstead.operators.tracks import TrackMeasure, Tracks
from roadstead.runtime import run_concurrently
from roadstead.settings import DEFAULTS, Rules

DIMENSION_COLUMNS = ("draft", "length", "width")
MOTION_COLUMNS = ("sog", "cog")
IMPUTED_COLUMNS = DIMENSION_COLUMNS + MOTION_COLUMNS

# Input expression for each median. Width is ignored when length is null.
_MEDIAN_INPUTS = {
    "draft": "draft",
    "length": "length",
    "width": "if(length IS NULL, NULL, width)",
}


def compute_type_medians(
    pings: DataFrame, exact: bool = True, scope: Sequence[str] = ()
) -> DataFrame:
    """Return the ping count (``pings``) and lower median of each dimension per vessel type."""
    keys = [*scope, "vessel_type"]
    if not exact:
        approx_medians = {
            f"median_{name}": f"percentile_approx({expr}, 0.5, {SKETCH_ACCURACY})"
            for name, expr in _MEDIAN_INPUTS.items()
        }
        return summarize(pings, keys, pings="count(*)", **approx_medians)

    unpivoted = with_columns(pings, **_MEDIAN_INPUTS).unpivot(
        keys, list(DIMENSION_COLUMNS), "dimension", "value"
    )
    group_keys = [*keys, "dimension"]
    counts = count_values(unpivoted, group_keys)
    medians = compute_exact_quantiles(counts, group_keys, median=covering_rank(0.5))
    return summarize(
        union_by_name([counts, medians]),
        keys,
        pings=f"sum(occurrences) DIV {len(DIMENSION_COLUMNS)}",
        **{
            f"median_{name}": f"max(if(dimension = '{name}', median, NULL))"
            for name in DIMENSION_COLUMNS
        },
    )


def flag_missing(
    pings: DataFrame, columns: Sequence[str], suffix: str = "imputed_flag"
) -> DataFrame:
    """Add ``<column>_<suffix>``, which is 1 where the column is null and 0 elsewhere."""
    return with_columns(pings, **missing_flags(columns, suffix).output)


def missing_flags(columns: Sequence[str], suffix: str = "imputed_flag") -> TrackMeasure:
    """Build a measure that flags nulls at fill time, so the flags are never shuffled or materialized."""
    return TrackMeasure(
        output={f"{name}_{suffix}": f"int({name} IS NULL)" for name in columns}
    )


def impute(
    pings: DataFrame,
    rules: Rules = DEFAULTS.rules,
    columns: Sequence[str] = IMPUTED_COLUMNS,
    measures: Sequence[TrackMeasure] = (),
    scope: Sequence[str] = (),
) -> DataFrame:
    """Impute nulls in ``columns``, then set speeds above the maximum to null.

    Nulls are forward-filled, then backfilled, per ship. If a ship never reported a value, dimensions
    fall back to the vessel type's median, and speed and course to 0. ``<column>_imputed_flag`` marks
    every input null and ``<column>_fallback_flag`` marks those that needed the fallback.

    Out-of-range speeds are forward-filled before they are removed, so the nulls that follow them
    stay null. ``measures`` are computed over the filled tracks in the same pass.
    """
    return impute_tracks(
        Tracks(flag_missing(pings, columns), rules, measures, columns, scope)
    )


def impute_tracks(tracks: Tracks) -> DataFrame:
    """Impute like ``impute``, using an existing ``Tracks`` that the caller can reuse."""
    columns = tracks.fill
    rules = tracks.rules
    scope = tracks.scope
    if set(columns) & set(DIMENSION_COLUMNS):
        unfilled = tracks.running
        pings, medians = run_concurrently(
            unfilled.sparkSession,
            tracks.pings,
            lambda: LookupTable.of(
                compute_type_medians(unfilled, rules.exact_medians, scope).drop("pings")
            ),
        )
        pings = medians.attach_to(pings, [*scope, "vessel_type"])
    else:
        pings = tracks.pings()
    pings = flag_missing(pings, columns, "fallback_flag")

    fallbacks = {
        name: f"median_{name}" if name in DIMENSION_COLUMNS else "0D"
        for name in columns
    }
    fill_exprs = {
        name: f"coalesce({name}, {fallback})" for name, fallback in fallbacks.items()
    }
    if "sog" in columns:
        fill_exprs["sog"] = null_above(fill_exprs["sog"], rules.max_speed_knots)
    return with_columns(pings, **fill_exprs).drop(
        *(f"median_{name}" for name in DIMENSION_COLUMNS)
    )
