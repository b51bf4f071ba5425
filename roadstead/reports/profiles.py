"""Column-level profiles of any DataFrame, each computed from a single scan of the source."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from roadstead.frames import summarize
from roadstead.operators.quantiles import (
    SKETCH_ACCURACY,
    count_values,
    compute_exact_quantiles,
    nearest_rank,
)
from roadstead.runtime import materialize
from roadstead.schemas import DOUBLE

QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}

# Exclusive upper bounds on a column's null percentage for the "good" and "warn" grades.
GOOD_NULL_PCT_THRESHOLD = 1
WARN_NULL_PCT_THRESHOLD = 5

KEY_FEATURES = (
    "delay_minutes",
    "ship_density",
    "port_throughput",
    "sog",
    "distance_to_port",
    "wind_speed_10m",
)
NUMERIC_GOLD_FEATURES = (
    "sog",
    "cog",
    "heading",
    "draft",
    "length",
    "width",
    "vessel_area",
    "dimension_ratio",
    "draft_to_length_ratio",
    "distance_to_port",
    "heading_error",
    "acceleration",
    "time_in_zone_hours",
    "ship_density",
    "avg_port_speed",
    "port_throughput",
    "delay_minutes",
)

_SUMMARY_AGGREGATES = {
    "value_count": "count({0})",
    "min_value": "double(min({0}))",
    "max_value": "double(max({0}))",
    "mean": "avg({0})",
    "stddev": "stddev_samp({0})",
}


def aggregate_per_column(
    rows: DataFrame, columns: Sequence[str] | Mapping[str, str], /, **aggregates: str
) -> DataFrame:
    """Return one row of aggregates per ``column_name``, even if the input is empty.

    ``{0}`` in an aggregate is replaced by the column name, or by its SQL expression if
    ``columns`` is a mapping.
    """

    def build_struct_expr(column: str) -> str:
        source_expr = columns[column] if isinstance(columns, Mapping) else column
        agg_exprs = ", ".join(
            f"{sql.format(source_expr)} AS {name}" for name, sql in aggregates.items()
        )
        return f"struct('{column}' AS column_name, {agg_exprs})"

    column_stats = summarize(
        rows, entries=f"array({', '.join(map(build_struct_expr, columns))})"
    )
    return column_stats.selectExpr("inline(entries)")


def compute_null_profile(rows: DataFrame) -> DataFrame:
    """Compute the count and percentage of null or NaN values and a quality grade per column."""
    nan_to_null_exprs = {
        field.name: (
            f"nanvl({field.name}, NULL)" if field.dataType == DOUBLE else field.name
        )
        for field in rows.schema
    }
    counts = aggregate_per_column(
        rows, nan_to_null_exprs, total="count(*)", present="count({0})"
    )
    return counts.selectExpr(
        "column_name",
        "total - present AS null_count",
        "try_divide(100 * null_count, total) AS null_pct",
        f"""CASE WHEN null_pct < {GOOD_NULL_PCT_THRESHOLD} THEN 'good'
                 WHEN null_pct < {WARN_NULL_PCT_THRESHOLD} THEN 'warn'
                 WHEN null_pct IS NOT NULL THEN 'bad' END AS grade""",
    )


def compute_exact_profile(
    rows: DataFrame,
    columns: Sequence[str] = KEY_FEATURES,
    is_materialized: bool = False,
) -> DataFrame:
    """Compute counts, mean, sample standard deviation, range and exact quartiles per column.

    The numeric ``columns`` are read more than once, so they are materialized first unless
    ``is_materialized`` is set.
    """
    numeric_df = rows.selectExpr(*(f"double({name}) AS {name}" for name in columns))
    numeric_df = numeric_df if is_materialized else materialize(numeric_df)
    unpivoted_df = numeric_df.unpivot([], list(columns), "column_name", "value")
    quartiles = compute_exact_quantiles(
        count_values(unpivoted_df, ["column_name"]),
        ["column_name"],
        **{name: nearest_rank(probability) for name, probability in QUARTILES.items()},
    )
    column_stats = aggregate_per_column(
        numeric_df, columns, **_SUMMARY_AGGREGATES, null_count="count(*) - count({0})"
    )
    return column_stats.join(quartiles, "column_name", "left").select(
        "column_name",
        "value_count",
        "null_count",
        "mean",
        "stddev",
        "min_value",
        *QUARTILES,
        "max_value",
    )


def compute_approximate_profile(
    rows: DataFrame,
    columns: Sequence[str] = NUMERIC_GOLD_FEATURES,
    probabilities: Mapping[str, float] = QUARTILES,
) -> DataFrame:
    """Profile columns like ``compute_exact_profile``, but with approximate quantiles.

    Using a quantile sketch avoids shuffling the raw values.
    """
    probabilities_sql = ", ".join(
        f"{probability}D" for probability in probabilities.values()
    )
    percentile_expr = f"percentile_approx(double({{0}}), array({probabilities_sql}), {SKETCH_ACCURACY})"
    return aggregate_per_column(
        rows, columns, **_SUMMARY_AGGREGATES, estimates=percentile_expr
    ).selectExpr(
        "column_name",
        "value_count",
        "min_value",
        *(f"estimates[{index}] AS {name}" for index, name in enumerate(probabilities)),
        "max_value",
        "mean",
        "stddev",
    )
