"""Running totals and rolling windows over a global ordering, without a single-partition sort."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import DataFrame

from roadstead.frames import with_columns, summarize
from roadstead.runtime import materialize

BLOCK_POSITIONS = 4096


def with_running_totals(
    rows: DataFrame, order: Sequence[str], /, **exprs: str
) -> DataFrame:
    """Add a cumulative sum, including the current row, for each named integer expression.

    Rows are range-partitioned on all ``order`` columns, so partitions stay balanced even when many
    rows share a timestamp. Each partition computes its own running sum, offset by the total of the
    preceding partitions. Only the per-partition totals are collected to the driver.
    """
    # Range boundaries are sampled, so materialize to ensure both reads see the same partitions.
    partitioned = materialize(
        with_columns(rows.repartitionByRange(*order), range_no="spark_partition_id()")
    )
    sum_exprs = {name: f"coalesce(sum({expr}), 0)" for name, expr in exprs.items()}
    range_totals = {
        row["range_no"]: row
        for row in summarize(partitioned, ["range_no"], **sum_exprs).collect()
    }

    window = f"OVER (PARTITION BY range_no ORDER BY {', '.join(order)} ROWS UNBOUNDED PRECEDING)"
    running_totals = {}
    for name, expr in exprs.items():
        subtotals = (
            range_totals[i][name] if i in range_totals else 0
            for i in range(max([0, *range_totals]))
        )
        offsets = ", ".join(f"{offset}L" for offset in accumulate(subtotals, initial=0))
        running_totals[name] = (
            f"array({offsets})[range_no] + coalesce(sum({expr}) {window}, 0)"
        )
    return with_columns(partitioned, **running_totals).drop("range_no")


def with_rolling_aggregates(
    rows: DataFrame,
    position_col: str,
    aggregates: Mapping[str, tuple[str, int]],
    within: Sequence[str] = (),
    include_own: bool = False,
) -> DataFrame:
    """Add trailing-window aggregates, excluding the current row unless ``include_own`` is set.

    ``position_col`` is a unique integer column, such as a rank or an hour number.
    ``aggregates`` maps each new column to a SQL aggregate and its window size in positions,
    as in ``{"recent": ("avg(delay)", 5)}``. Windows are partitioned by the ``within`` columns.

    Positions are split into blocks that are windowed separately. The last rows of each block are
    replicated into the next one, so frames are not truncated at block boundaries.
    """
    max_lookback = max(window_size for _, window_size in aggregates.values())
    block_size = max(BLOCK_POSITIONS, max_lookback)
    exploded = rows.selectExpr(
        "*",
        f"explode(if(pmod({position_col}, {block_size}) < {block_size - max_lookback}, array(0), array(0, 1))) AS lent",
    )
    exploded = with_columns(
        exploded, block=f"floor({position_col} / {block_size}) + lent"
    )

    def build_frame_clause(window_size: int) -> str:
        if include_own:
            return f"RANGE BETWEEN {window_size - 1} PRECEDING AND CURRENT ROW"
        return f"RANGE BETWEEN {window_size} PRECEDING AND 1 PRECEDING"

    window_spec = (
        f"PARTITION BY {', '.join(['block', *within])} ORDER BY {position_col}"
    )
    window_exprs = {
        name: f"{aggregate} OVER ({window_spec} {build_frame_clause(window_size)})"
        for name, (aggregate, window_size) in aggregates.items()
    }
    return (
        with_columns(exploded, **window_exprs).filter("lent = 0").drop("lent", "block")
    )
