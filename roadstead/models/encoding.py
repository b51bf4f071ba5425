"""Numeric encoding of feature columns for tree models."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    expr,
    lit,
    rint,
    transform,
    when,
)

from roadstead.errors import ValidationError
from roadstead.frames import summarize
from roadstead.functions.numbers import finite_or_null
from roadstead.schemas import STRING

MAX_CATEGORIES = 1000


@dataclass(frozen=True)
class FeatureEncoding:
    """A model's ordered feature names and the levels of its categorical features."""

    features: list[str]
    categories: dict[str, list[str]] = field(default_factory=dict)

    @classmethod
    def learn(
        cls, visits: DataFrame, features: Sequence[str], categorical: Sequence[str] = ()
    ) -> FeatureEncoding:
        """Fit an ordinal encoding of string and ``categorical`` features, ordered by mean target.

        This ordering lets one threshold separate levels with short waits from those with long waits.
        """
        string_columns = {
            column.name for column in visits.schema if column.dataType == STRING
        }
        categories = {}
        for name in (
            name for name in features if name in string_columns or name in categorical
        ):
            non_null = visits.selectExpr(
                f"string({name}) AS level", "target_log"
            ).dropna()
            means = summarize(non_null, ["level"], mean="avg(target_log)").orderBy(
                "mean", "level"
            )
            categories[name] = [row["level"] for row in means.take(MAX_CATEGORIES + 1)]
            if len(categories[name]) > MAX_CATEGORIES:
                raise ValidationError(f"{name} has over {MAX_CATEGORIES} levels")
        return cls(list(features), categories)

    def apply(self, visits: DataFrame) -> Column:
        """Encode the features, selected by name, as an array. Nulls and unseen levels become NaN."""
        missing_features = sorted(set(self.features) - set(visits.columns))
        if missing_features:
            raise ValidationError(
                f"the model needs features that are absent: {', '.join(missing_features)}"
            )
        codes = [self._code(name) for name in self.features]
        # Floating-point sums depend on row order. Round so that trees cannot split on that noise.
        rounded = transform(
            array(*codes), lambda x: (rint(x * 1e9) / 1e9).cast("float")
        )
        nan = lit(math.nan)
        return transform(
            rounded, lambda x: coalesce(finite_or_null(x.cast("double")), nan)
        )

    def _code(self, name: str) -> Column:
        if name not in self.categories:
            return expr(f"double({name})")
        levels = lit(self.categories[name]).cast("array<string>")
        code = array_position(levels, col(name).cast("string"))
        return when(code > 0, code.cast("double"))


def to_feature_matrix(encoded: pa.Array) -> np.ndarray:
    """Convert a batch of ``FeatureEncoding.apply`` output to an (n_features, n_rows) matrix."""
    return np.ascontiguousarray(
        encoded.flatten().to_numpy().reshape(len(encoded), -1).T
    )
