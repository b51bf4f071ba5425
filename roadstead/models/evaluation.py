"""Metrics comparing forecasts with observed waits, grouped by a column such as ``run_id``."""

from __future__ import annotations

from pyspark.sql import DataFrame

from roadstead.frames import with_columns, summarize
from roadstead.functions.delay import (
    QUANTILE_LEVELS,
    delay_class,
    to_log_scale,
    to_minutes,
)
from roadstead.functions.numbers import finite_or_null
from roadstead.operators.joins import LookupTable
from roadstead.operators.quantiles import (
    MEDIAN,
    count_values,
    compute_exact_quantiles,
    interpolated,
)
from roadstead.runtime import materialize

BOUNDS = tuple(QUANTILE_LEVELS)
HISTOGRAM_BINS = 100
SAMPLE_SIZE = 5000


def pair_with_actual(forecasts: DataFrame, actual: str = "actual_minutes") -> DataFrame:
    """Add the evaluation columns to rows that have ``predicted_log`` and the capped actual wait."""
    paired = with_columns(
        forecasts, actual=actual, predicted=to_minutes("predicted_log")
    )
    return with_columns(
        paired,
        actual_log=to_log_scale("actual"),
        residual="actual - predicted",
        actual_class=delay_class("actual"),
        predicted_class=delay_class("predicted"),
    )


def clean_forecast_log(forecast_log: DataFrame, runs: DataFrame) -> DataFrame:
    """Drop invalid forecasts, deduplicate, convert to minutes and apply each run's wait cap."""
    numeric_columns = [
        "observed_minutes",
        "point_log",
        *(f"{bound}_log" for bound in BOUNDS),
    ]
    valid = with_columns(
        forecast_log, **{name: finite_or_null(name) for name in numeric_columns}
    ).filter("observed_minutes >= 0 AND point_log IS NOT NULL")
    caps = LookupTable.of(runs.filter("cap_hours > 0").select("run_id", "cap_hours"))
    with_caps = caps.attach_to(
        valid.dropDuplicates(["forecast_id"]), ["run_id"], "inner"
    )
    forecasts = with_columns(
        with_caps,
        predicted_log="point_log",
        **{bound: to_minutes(f"{bound}_log") for bound in BOUNDS},
    )
    return pair_with_actual(
        forecasts, actual="least(observed_minutes, cap_hours * 60D)"
    )


def _r2(actual: str, predicted: str) -> str:
    unexplained = f"try_divide(avg(pow({actual} - {predicted}, 2)), var_pop({actual}))"
    return f"CASE WHEN min(actual) < max(actual) THEN 1 - {unexplained} END"


def _with_median(
    scores: DataFrame, forecasts: DataFrame, by: str, name: str, expr: str
) -> DataFrame:
    medians = compute_exact_quantiles(
        count_values(forecasts, [by], expr), [by], **{name: MEDIAN}
    )
    return scores.join(medians, by, "left")


def point_scores(forecasts: DataFrame, by: str = "run_id") -> DataFrame:
    """Compute error metrics, delay-class accuracy and R-squared (null if all waits are equal)."""
    return summarize(
        forecasts,
        [by],
        forecasts="count(*)",
        mae="avg(abs(residual))",
        rmse="sqrt(avg(residual * residual))",
        r2=_r2("actual", "predicted"),
        r2_log=_r2("actual_log", "predicted_log"),
        mape="avg(try_divide(abs(residual), actual))",
        category_accuracy="avg(int(actual_class = predicted_class))",
    )


def regression_metrics(forecasts: DataFrame, by: str = "run_id") -> DataFrame:
    """Compute ``point_scores`` and, in an extra pass, the exact median absolute error."""
    return _with_median(
        point_scores(forecasts, by), forecasts, by, "median_ae", "abs(residual)"
    )


def _complete_intervals(forecasts: DataFrame) -> DataFrame:
    return forecasts.filter(" AND ".join(f"{bound} IS NOT NULL" for bound in BOUNDS))


def interval_scores(forecasts: DataFrame, by: str = "run_id") -> DataFrame:
    """Compute coverage and width of complete P10-P90 intervals. Crossed bounds count as misses."""
    return summarize(
        _complete_intervals(forecasts),
        [by],
        forecasts="count(*)",
        coverage="avg(int(actual BETWEEN p10 AND p90))",
        avg_width="avg(p90 - p10)",
        crossed="count_if(p10 > p90)",
    )


def interval_metrics(forecasts: DataFrame, by: str = "run_id") -> DataFrame:
    """Compute ``interval_scores`` and, in an extra pass, the exact median absolute error of P50."""
    scores = interval_scores(forecasts, by)
    complete = _complete_intervals(forecasts)
    return _with_median(scores, complete, by, "p50_median_ae", "abs(actual - p50)")


def quantile_calibration(forecasts: DataFrame, by: str = "run_id") -> DataFrame:
    """Compute the share of waits < and <= each bound, and the bound's pinball loss in minutes.

    A well-calibrated bound has its ``level`` between the two shares. This shows which end of an
    interval causes undercoverage.
    """
    bounds = ", ".join(
        f"'{name}', {level}D, {name}" for name, level in QUANTILE_LEVELS.items()
    )
    stack_expr = f"stack({len(QUANTILE_LEVELS)}, {bounds}) AS (bound, level, minutes)"
    return summarize(
        forecasts.selectExpr(by, "actual", stack_expr).filter("minutes IS NOT NULL"),
        [by, "bound", "level"],
        forecasts="count(*)",
        share_below="avg(int(actual < minutes))",
        share_at_most="avg(int(actual <= minutes))",
        pinball_loss="avg((actual - minutes) * (level - int(actual < minutes)))",
    )


def confusion_matrix(forecasts: DataFrame, by: str = "run_id") -> DataFrame:
    """Count forecasts per (actual, predicted) class pair, with their share of the actual class."""
    cells = summarize(
        forecasts, [by, "actual_class", "predicted_class"], forecasts="count(*)"
    )
    class_window = f"OVER (PARTITION BY {by}, actual_class)"
    return with_columns(
        cells, share_of_actual=f"forecasts / sum(forecasts) {class_window}"
    )


def residual_histogram(
    forecasts: DataFrame, by: str = "run_id", bins: int = HISTOGRAM_BINS
) -> DataFrame:
    """Count residuals in equal-width bins from their minimum to maximum, including empty bins.

    The last bin includes its upper edge. If all residuals are equal, the bins span a range of 1.
    """
    residuals = materialize(forecasts.select(by, "residual"))
    extremes = summarize(
        residuals, [by], least="min(residual)", greatest="max(residual)"
    )
    ranges = LookupTable.of(
        with_columns(
            extremes,
            low="least - if(least = greatest, 0.5D, 0)",
            high="greatest + if(least = greatest, 0.5D, 0)",
        )
    )

    def edge_expr(index: str) -> str:
        return f"if({index} = {bins}, high, low + (high - low) * ({index}) / {bins})"

    # Floating-point division can be off by one bin, so correct it against the reported edges.
    binned = with_columns(
        ranges.attach_to(residuals, [by]),
        guess=f"floor(try_divide((residual - low) * {bins}, high - low))",
        exact=f"guess + int(residual >= {edge_expr('guess + 1')}) - int(residual < {edge_expr('guess')})",
        bin_no=f"int(if(least = greatest, {bins // 2}, least(greatest(exact, 0), {bins - 1})))",
    )
    counts = summarize(binned, [by, "bin_no"], forecasts="count(*)")
    all_bins = ranges.rows.selectExpr(
        "*", f"explode(sequence(0, {bins - 1})) AS bin_no"
    )
    return all_bins.join(counts, [by, "bin_no"], "left").selectExpr(
        by,
        "bin_no",
        f"{edge_expr('bin_no')} AS lower_edge",
        f"{edge_expr('bin_no + 1')} AS upper_edge",
        "coalesce(forecasts, 0) AS forecasts",
    )


def residual_summary(forecasts: DataFrame, by: str = "run_id") -> DataFrame:
    """Compute the bias, P1 and P99 of the residuals, and P99 of actual and predicted waits."""
    series = ["residual", "actual", "predicted"]
    values = materialize(forecasts.select(by, *series))
    keys = [by, "series"]
    counts = count_values(values.unpivot([by], series, "series", "value"), keys)
    tail_quantiles = summarize(
        compute_exact_quantiles(
            counts, keys, p01=interpolated(0.01), p99=interpolated(0.99)
        ),
        [by],
        residual_p01="max(p01) FILTER (WHERE series = 'residual')",
        **{
            f"{name}_p99": f"max(p99) FILTER (WHERE series = '{name}')"
            for name in series
        },
    )
    totals = summarize(
        values, [by], forecasts="count(*)", mean_residual="avg(residual)"
    )
    return totals.join(tail_quantiles, by, "left")


def sample_forecasts(
    forecasts: DataFrame,
    by: str = "run_id",
    identity: str = "forecast_id",
    size: int = SAMPLE_SIZE,
) -> DataFrame:
    """Return a deterministic uniform sample of ``size`` forecasts per group, or all if fewer.

    Selects the rows with the lowest ``identity`` hashes. Row counts per hash-prefix bucket
    identify the buckets containing those rows, so few rows beyond the sample need to be ranked.
    """
    hashed = materialize(
        with_columns(forecasts, draw=f"xxhash64({identity})", lot="draw >> 48")
    )
    buckets = summarize(hashed, [by, "lot"], rows="count(*)")
    buckets = with_columns(
        buckets, before=f"sum(rows) OVER (PARTITION BY {by} ORDER BY lot) - rows"
    )
    candidates = LookupTable.of(buckets.filter(f"before < {size}")).attach_to(
        hashed, [by, "lot"], "inner"
    )
    bucket_window = f"OVER (PARTITION BY {by}, lot ORDER BY draw, {identity})"
    ranked = with_columns(candidates, place=f"before + row_number() {bucket_window}")
    return ranked.filter(f"place <= {size}").select(*forecasts.columns)


def strategy_leaderboard(scores: DataFrame, runs: DataFrame) -> DataFrame:
    """List scored runs per experiment with R-squared gain over its baseline, flagging the best."""
    experiment_runs = runs.filter("experiment IS NOT NULL").select(
        "run_id", "experiment", "strategy", "cap_hours"
    )
    score_columns = ["run_id", "r2", "r2_log", "mae", "median_ae", "category_accuracy"]
    partition_clause = "PARTITION BY experiment"
    baseline_r2 = (
        f"min_by(r2, if(strategy = 'baseline', run_id, NULL)) OVER ({partition_clause})"
    )
    rank = f"row_number() OVER ({partition_clause} ORDER BY r2 DESC NULLS LAST, run_id)"
    return with_columns(
        experiment_runs.join(scores.select(*score_columns), "run_id"),
        r2_gain=f"r2 - {baseline_r2}",
        is_best=f"r2 IS NOT NULL AND {rank} = 1",
    )
