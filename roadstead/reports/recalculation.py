"""Reconcile published gold batches against values recomputed from their pings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from roadstead import schemas
from roadstead.frames import break_codegen_stage, with_columns, union_by_name, summarize
from roadstead.operators.layers import with_ping_features, enrich, build_gold_tracks
from roadstead.settings import DEFAULTS, Settings

TOLERANCE = 1e-6

_TRACK_INPUTS = (*schemas.PING_KEY, "latitude", "longitude", "sog", "status")
_CROSS_PING_COLUMNS = (
    "acceleration",
    "time_in_zone_hours",
    "ship_density",
    "avg_port_speed",
    "port_throughput",
    "visit_id",
    "delay_minutes",
)
_PER_PING_COLUMNS = tuple(
    name
    for name in schemas.GOLD.names
    if name not in (*schemas.SILVER.names, *_CROSS_PING_COLUMNS)
)


def audit_derived_columns(
    batch_gold: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count ``pings``, ``mismatches`` and affected ``ships`` per ``batch`` and derived column.

    Values are recomputed from the stored silver columns, treating all batches as one history.
    Columns that depend on other pings can therefore differ near the boundaries of independently
    built batches. Only those columns are shuffled; the rest are compared during the scan.
    """
    silver = _with_stored_values(batch_gold, schemas.SILVER.names, _PER_PING_COLUMNS)
    track_inputs = _with_stored_values(batch_gold, _TRACK_INPUTS, _CROSS_PING_COLUMNS)
    cross_ping_features = enrich(
        build_gold_tracks(track_inputs, settings, fill=()), settings, describes=False
    )
    mismatch_counts = [
        _count_mismatches(
            break_codegen_stage(with_ping_features(silver, settings)), _PER_PING_COLUMNS
        ),
        _count_mismatches(cross_ping_features, _CROSS_PING_COLUMNS),
    ]
    return with_columns(union_by_name(mismatch_counts), passed="mismatches = 0")


def _with_stored_values(
    batch_gold: DataFrame, input_columns: Sequence[str], derived_columns: Sequence[str]
) -> DataFrame:
    return batch_gold.selectExpr(
        *input_columns, "batch", f"struct({', '.join(derived_columns)}) AS stored"
    )


def _count_mismatches(recomputed_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    count_exprs = {}
    for name in columns:
        mismatch_expr = f"NOT stored.{name} <=> {name}"
        if schemas.GOLD[name].dataType == schemas.DOUBLE:
            mismatch_expr = (
                f"coalesce(abs(stored.{name} - {name}) > {TOLERANCE}, {mismatch_expr})"
            )
        count_exprs[name] = f"count_if({mismatch_expr})"
    counts_by_ship = summarize(
        recomputed_df, ["batch", "mmsi"], pings="count(*)", **count_exprs
    )
    return summarize(
        counts_by_ship.unpivot(
            ["batch", "pings"], list(columns), "column_name", "differing"
        ),
        ["batch", "column_name"],
        pings="sum(pings)",
        mismatches="sum(differing)",
        ships="count_if(differing > 0)",
    )
