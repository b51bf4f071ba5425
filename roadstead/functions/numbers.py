"""Null-preserving numeric bounds and strict string-to-number parsing."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import rint, substring_index, when
from pyspark.sql.types import DataType, DoubleType

from roadstead.frames import Expression, as_column

# Stricter than Spark's cast, which also accepts "1d", "0x1p3" and "Infinity".
_DECIMAL = r"\A *[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *\z"
_FINITE_DECIMAL = r"\A-?\d{1,300}+\.?\d{0,8}+\z"
_ZERO_FRACTION = r"\A[+-]?\d++(?:\.0*+)?\z"


def finite_or_null(value: Expression) -> Column:
    """Replace NaN and infinite values with null."""
    value = as_column(value)
    return when(F.abs(value) < math.inf, value)


def null_above(value: Expression, limit: float) -> Column:
    """Replace values greater than ``limit`` with null."""
    value = as_column(value)
    return when(value <= limit, value)


def clip(
    value: Expression, lowest: float = -math.inf, highest: float = math.inf
) -> Column:
    """Clip a value to a range. Unlike ``least`` and ``greatest``, this preserves nulls."""
    value = as_column(value)
    return when(value < lowest, lowest).when(value > highest, highest).otherwise(value)


def parse_number(text: Expression, data_type: DataType) -> Column:
    """Parse a finite decimal string as ``data_type``, returning null if it is invalid.

    Integer types require a whole number within range; "70.0" parses as 70.
    """
    text = as_column(text)
    number = text.try_cast(DoubleType())
    if data_type == DoubleType():
        return when(text.rlike(_FINITE_DECIMAL), number).when(
            text.rlike(_DECIMAL), finite_or_null(number)
        )
    # Cast plain digits directly, since a double cannot represent every 64-bit id.
    int_part = substring_index(text, ".", 1).try_cast(data_type)
    is_whole = text.rlike(_DECIMAL) & (number == rint(number))
    return when(text.rlike(_ZERO_FRACTION), int_part).when(
        is_whole, number.try_cast(data_type)
    )
