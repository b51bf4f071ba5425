"""Probability calibration for raw classifier scores."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from roadstead.frames import with_columns, summarize

# Standard deviation of the Gaussian prior, centered on slope 1 and intercept 0.
_PRIOR_STDDEV = 5.0
_NEWTON_STEPS = 50


@dataclass(frozen=True)
class Calibration:
    """Logistic calibration (Platt scaling) of scores that already approximate log odds."""

    slope: float = 1.0
    intercept: float = 0.0

    @classmethod
    def fit(cls, examples: DataFrame) -> Calibration:
        """Fit on ``evidence``, ``label`` and ``weight`` columns. Empty input gives the defaults.

        Spark aggregates the examples into bins of width 0.01, and only the bins are collected.
        A weak prior keeps the parameters finite when the labels are perfectly separable.
        """
        rounded_df = with_columns(examples, evidence="round(evidence, 2)")
        bins_df = summarize(
            rounded_df, ["evidence"], total="sum(weight)", ones="sum(weight * label)"
        )
        scores, totals, positives = (
            np.array(sorted(map(list, bins_df.collect())), float).reshape(-1, 3).T
        )
        features = np.stack([scores, np.ones_like(scores)])
        prior_mean = np.array([1.0, 0.0])
        precision = _PRIOR_STDDEV**-2

        def loss(params: np.ndarray) -> float:
            logits = params @ features
            penalty = precision * np.sum((params - prior_mean) ** 2) / 2
            return totals @ np.logaddexp(0, logits) - positives @ logits + penalty

        params = prior_mean
        for _ in range(_NEWTON_STEPS):
            probs = cls(*params).probability(scores)
            gradient = features @ (totals * probs - positives) + precision * (
                params - prior_mean
            )
            hessian = (
                features * totals * probs * (1 - probs)
            ) @ features.T + precision * np.eye(2)
            step = np.linalg.solve(hessian, gradient)
            while loss(params - step) > loss(params):
                step /= 2
            params = params - step
        return cls(*params.tolist())

    def probability(self, scores: np.ndarray) -> np.ndarray:
        """Return the calibrated probability of label 1."""
        return np.exp(-np.logaddexp(0, -(self.slope * scores + self.intercept)))
