"""Loss functions for boosted trees: squared error for the mean, pinball loss for quantiles."""

from __future__ import annotations

from dataclasses import dataclass
from typing import ClassVar

import numpy as np
from pyspark.sql import DataFrame

from roadstead.frames import with_columns, summarize
from roadstead.operators.quantiles import (
    count_values,
    covering_rank,
    compute_exact_quantiles,
)
from roadstead.settings import Trees

# Residual bins are about 4% of the magnitude wide, are finest below 0.01 and extend to about 40.
_RESIDUAL_UNIT = 0.01
_BINS_PER_FOLD = 24
_OUTERMOST_BIN = 216

GRID_STEPS = 2**20


def quantize(values: np.ndarray) -> np.ndarray:
    """Round to a binary fixed-point grid so that sums are exact and order-independent."""
    return np.rint(values * GRID_STEPS) / GRID_STEPS


def count_and_sum(groups: np.ndarray, values: np.ndarray, n_groups: int) -> np.ndarray:
    """Return one row per group with the count and sum of its values."""
    return np.stack(
        [np.bincount(groups, weights, n_groups) for weights in (None, values)], axis=1
    )


def soft_threshold(sums: np.ndarray, settings: Trees) -> np.ndarray:
    """Shrink gradient sums toward 0 by ``reg_alpha`` (L1 regularization)."""
    return sums - np.clip(sums, -settings.reg_alpha, settings.reg_alpha)


@dataclass(frozen=True)
class SquaredLoss:
    """Squared error loss for predicting the mean. The evaluation metric is absolute error."""

    fewest_trees: ClassVar[int] = 1

    def best_constant(self, examples: DataFrame) -> float:
        label_sum = "double(sum(CAST(label AS decimal(20, 14))))"
        return summarize(examples, mean=f"coalesce({label_sum} / count(*), 0)").first()[
            "mean"
        ]

    def error(self, residuals: np.ndarray) -> np.ndarray:
        return np.abs(residuals)

    def gradient(self, residuals: np.ndarray) -> np.ndarray:
        return residuals

    def summarize_leaves(
        self, leaf_indices: np.ndarray, residuals: np.ndarray, n_leaves: int
    ) -> np.ndarray:
        return count_and_sum(leaf_indices, quantize(residuals), n_leaves)

    def leaf_value(self, summary: np.ndarray, settings: Trees) -> float:
        count, total = summary
        return float(
            soft_threshold(total, settings) / (max(count, 1) + settings.reg_lambda)
        )


@dataclass(frozen=True)
class PinballLoss:
    """Loss for predicting the ``level`` quantile. Leaves estimate that quantile of residuals."""

    level: float
    fewest_trees: ClassVar[int] = 0

    def best_constant(self, examples: DataFrame) -> float:
        counts = count_values(with_columns(examples, whole="0"), ["whole"], "label")
        rows = compute_exact_quantiles(
            counts, ["whole"], quantile=covering_rank(self.level)
        ).collect()
        return rows[0]["quantile"] if rows else 0.0

    def error(self, residuals: np.ndarray) -> np.ndarray:
        return np.maximum(self.level * residuals, (self.level - 1) * residuals)

    def gradient(self, residuals: np.ndarray) -> np.ndarray:
        # Near-zero residuals get no gradient. This matters as many waits tie at zero or the cap.
        return (self.level - (residuals < 0)) * (np.abs(residuals) > 1e-3)

    def summarize_leaves(
        self, leaf_indices: np.ndarray, residuals: np.ndarray, n_leaves: int
    ) -> np.ndarray:
        bins = np.rint(_BINS_PER_FOLD * np.arcsinh(residuals / _RESIDUAL_UNIT)).astype(
            int
        )
        bins = bins.clip(-_OUTERMOST_BIN, _OUTERMOST_BIN) + _OUTERMOST_BIN
        n_bins = 2 * _OUTERMOST_BIN + 1
        return np.bincount(
            leaf_indices * n_bins + bins, minlength=n_leaves * n_bins
        ).reshape(n_leaves, n_bins)

    def leaf_value(self, summary: np.ndarray, settings: Trees) -> float:
        if not summary.any():
            return 0.0
        quantile_bin = (
            np.searchsorted(np.cumsum(summary), self.level * summary.sum())
            - _OUTERMOST_BIN
        )
        return float(_RESIDUAL_UNIT * np.sinh(quantile_bin / _BINS_PER_FOLD))


Loss = SquaredLoss | PinballLoss
