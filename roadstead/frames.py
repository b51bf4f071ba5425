"""DataFrame helpers used throughout the library."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Expression = Column | str
"""A Column or a Spark SQL expression string, such as a column name."""


def as_column(expression: Expression) -> Column:
    """Parse a SQL expression string, or return a Column unchanged."""
    return F.expr(expression) if isinstance(expression, str) else expression


def with_columns(rows: DataFrame, /, **columns: Expression) -> DataFrame:
    """Add or replace columns. Expressions may reference new columns defined earlier in the call."""
    if not columns:
        return rows
    return rows.withColumns({name: as_column(expr) for name, expr in columns.items()})


def summarize(
    rows: DataFrame, group_keys: Sequence[str] = (), /, **aggregates: Expression
) -> DataFrame:
    """Aggregate by ``group_keys``, or into a single row if no keys are given."""
    agg_exprs = [
        F.expr(f"{expr} AS `{name}`") if isinstance(expr, str) else expr.alias(name)
        for name, expr in aggregates.items()
    ]
    return rows.groupBy(*group_keys).agg(*agg_exprs)


def break_codegen_stage(rows: DataFrame) -> DataFrame:
    """Insert a whole-stage codegen boundary, splitting the generated code into separate methods.

    The JVM does not JIT-compile methods over 8,000 bytes, a limit that long chains of joins and
    projections on wide rows exceed. Observing a count ends the method without adding a shuffle or
    changing the data.
    """
    return rows.observe(f"rows_{uuid.uuid4().hex}", F.expr("count(*)"))


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def cross_join_all(*dfs: DataFrame) -> DataFrame:
    """Combine single-row DataFrames with disjoint columns into one row."""
    union_df = union_by_name(dfs)
    return summarize(union_df, **{name: f"max({name})" for name in union_df.columns})


def create_small_df(
    spark: SparkSession, records: Iterable[Mapping[str, Any]], schema: StructType
) -> DataFrame:
    """Create a DataFrame from a few driver-side records, such as scores or settings."""
    table = pa.Table.from_pylist(list(records), to_arrow_schema(schema))
    return spark.createDataFrame(table, schema)
