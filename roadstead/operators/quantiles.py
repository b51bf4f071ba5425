"""Exact quantiles for groups of any size.

Spark's ``percentile`` and ``median`` buffer all distinct values of a group in a single task's
memory. This module instead counts each distinct value, uses a histogram of narrow buckets to
locate the target ranks, and sorts only the buckets that contain them.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from roadstead.frames import with_columns, summarize
from roadstead.operators.joins import LookupTable
from roadstead.runtime import materialize

# Log-scale buckets, each 0.02% of its values' magnitude wide. The range of doubles bounds their count.
_VALUE_BUCKET_SQL = (
    "bigint(sign(value) * (floor(coalesce(ln(abs(value)), 0) * 4096) + 4000000))"
)

# The relative rank error of Spark's quantile sketch is at most 1 / accuracy.
SKETCH_ACCURACY = 10_000


@dataclass(frozen=True)
class Quantile:
    """A zero-based position among ``n`` ascending values, as SQL in exact decimal arithmetic."""

    position: str


def nearest_rank(fraction: float) -> Quantile:
    """Select the value nearest to position ``(n - 1) * fraction``, rounding ties up."""
    return Quantile(f"floor((n - 1) * {fraction}BD + 0.5BD)")


def covering_rank(fraction: float) -> Quantile:
    """Select the smallest value with at least ``fraction`` of all values at or below it."""
    return Quantile(f"greatest(ceil(n * {fraction}BD) - 1, 0)")


def interpolated(fraction: float) -> Quantile:
    """Interpolate linearly between the two values around position ``(n - 1) * fraction``."""
    return Quantile(f"(n - 1) * {fraction}BD")


MEDIAN = interpolated(0.5)


def count_values(
    df: DataFrame, keys: Sequence[str], value: str = "value", weight: str = "1"
) -> DataFrame:
    """Count the ``occurrences`` of each distinct ``value`` per group, including null.

    This is the only scan of ``df``; the counts are materialized for later passes.
    """
    values_df = with_columns(df, value=value)
    return materialize(
        summarize(values_df, [*keys, "value"], occurrences=f"sum({weight})")
    )


def compute_exact_quantiles(
    counts: DataFrame, keys: Sequence[str], /, **quantiles: Quantile
) -> DataFrame:
    """Compute the named quantiles per group from ``count_values`` output. Keys must not be null.

    Null values are ignored, and groups with no values are omitted. Without keys, the result
    always has exactly one row.
    """
    bucketed = with_columns(
        counts.filter("value IS NOT NULL AND NOT isnan(value)"),
        band=f"if(abs(value) < double('inf'), {_VALUE_BUCKET_SQL}, bigint(sign(value)) * 8000000)",
    )
    rank_bounds = {
        name: (
            f"bigint(floor({quantile.position}))",
            f"bigint(ceil({quantile.position}))",
        )
        for name, quantile in quantiles.items()
    }

    partition_clause = f"PARTITION BY {', '.join(keys)}" if keys else ""
    histogram = with_columns(
        summarize(bucketed, [*keys, "band"], size="sum(occurrences)"),
        below=f"sum(size) OVER ({partition_clause} ORDER BY band) - size",
        n=f"sum(size) OVER ({partition_clause})",
    )
    contains_target_rank = " OR ".join(
        f"{rank} - below BETWEEN 0 AND size - 1"
        for bounds in rank_bounds.values()
        for rank in bounds
    )
    bucket_window = f"OVER (PARTITION BY {', '.join([*keys, 'band'])} ORDER BY value)"
    candidates = with_columns(
        LookupTable.of(histogram.filter(contains_target_rank)).attach_to(
            bucketed, [*keys, "band"], "inner"
        ),
        through=f"below + sum(occurrences) {bucket_window}",
    )

    quantile_exprs = {}
    for name, bounds in rank_bounds.items():
        low, high = (f"min(if(through > {rank}, value, NULL))" for rank in bounds)
        weight = f"double(max({quantiles[name].position} - {bounds[0]}))"
        quantile_exprs[name] = (
            f"if({low} = {high}, {low}, {low} + ({high} - {low}) * {weight})"
        )
    return summarize(candidates, keys, **quantile_exprs)
