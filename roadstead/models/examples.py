"""Training data for tree models: encoded examples and candidate split thresholds."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame

from roadstead.frames import with_columns, summarize
from roadstead.models.encoding import FeatureEncoding
from roadstead.operators.ordering import with_running_totals
from roadstead.runtime import materialize

# No threshold is placed between values within this relative or absolute tolerance.
_MIN_GAP = 4e-6


@dataclass(frozen=True)
class TrainingData:
    """Encoded ``rows`` with columns ``features``, ``label``, ``held_out`` and ``draw`` (key hash)."""

    rows: DataFrame
    count: int
    encoding: FeatureEncoding
    thresholds: list[np.ndarray]

    @classmethod
    def of(
        cls,
        df: DataFrame,
        encoding: FeatureEncoding,
        key: Sequence[str],
        held_out: str,
        max_bins: int,
    ) -> TrainingData:
        """Prepare rows with a ``target_log``. ``held_out`` is a SQL predicate for validation rows."""
        encoded = with_columns(df, features=encoding.apply(df)).selectExpr(
            "features",
            "target_log AS label",
            f"{held_out} AS held_out",
            f"xxhash64({', '.join(key)}) AS draw",
        )
        encoded = materialize(encoded)
        count = encoded.count()
        thresholds = [[] for _ in encoding.features]
        for lower, upper in pairwise(
            sorted(_compute_quantile_bins(encoded, count, max_bins).collect())
        ):
            has_gap = upper["low"] - lower["high"] > _MIN_GAP * max(
                1, abs(upper["low"])
            )
            if lower["feature"] == upper["feature"] and has_gap:
                thresholds[lower["feature"]].append((lower["high"] + upper["low"]) / 2)
        return cls(
            encoded,
            count,
            encoding,
            [np.array(edges, np.float32) for edges in thresholds],
        )


def _compute_quantile_bins(encoded: DataFrame, count: int, max_bins: int) -> DataFrame:
    """Bin each ``feature`` by exact quantiles and return each bin's ``low`` and ``high`` value."""
    values = encoded.selectExpr("posexplode(features) AS (feature, value)")
    values = summarize(values, ["feature", "value"], n="count(*)")
    # Including NaNs, all features have the same value count, so one global running total suffices.
    ranked = with_running_totals(values, ["feature", "value"], through="n").filter(
        "NOT isnan(value)"
    )
    binned = with_columns(
        ranked, bin=f"floor((through - n / 2) * {max_bins} / {max(count, 1)})"
    )
    return summarize(binned, ["feature", "bin"], low="min(value)", high="max(value)")
