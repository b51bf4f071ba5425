"""Deterministic, size-bounded sampling for training classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import create_map, expr, lit

from roadstead.errors import ValidationError
from roadstead.frames import with_columns, summarize

MAX_CLASSES = 512


def bounded_sample(
    df: DataFrame, key: str, limit: int, size: str = "1", per: str = "0"
) -> DataFrame:
    """Sample rows with a total ``size`` of at most ``limit`` for each class defined by ``per``.

    A class within the limit is kept in full. Sampling uses a hash of ``key``, so it is independent
    of partitioning and row order. Rows are neither sorted nor shuffled: the cutoff comes from a
    histogram of the hashes with a few thousand log-scale bins.
    """
    hash_bin = f"floor(256 * log2(shiftrightunsigned(xxhash64({key}), 11) + 1))"
    binned = df.selectExpr(f"{per} AS class", f"{hash_bin} AS draw", f"{size} AS size")
    histogram = summarize(binned, ["class", "draw"], size="sum(size)")
    cumulative = with_columns(
        histogram, total="sum(size) OVER (PARTITION BY class ORDER BY draw)"
    )
    cutoffs_df = summarize(
        cumulative.filter(f"total <= {limit}"), ["class"], cut="max(draw)"
    )
    cutoffs = cutoffs_df.orderBy("class").take(MAX_CLASSES + 1)
    if len(cutoffs) > MAX_CLASSES:
        raise ValidationError(f"the labels have over {MAX_CLASSES} distinct values")
    if not cutoffs:
        return df.filter("false")
    cutoff_by_class = create_map(*(lit(value) for row in cutoffs for value in row))
    return df.filter(expr(hash_bin) <= cutoff_by_class[expr(per)])
