"""Correlation-based feature selection: find and drop redundant features."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations, combinations_with_replacement
from statistics import fmean

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from roadstead.frames import with_columns, create_small_df, summarize
from roadstead.models.splits import SPLIT_COLUMNS
from roadstead.schemas import BIGINT, DOUBLE, LABELED_VISIT, STRING, struct

# Mean correlations within this tolerance are treated as tied, to allow for floating-point error.
_TIE_TOLERANCE = 1e-12

_PAIRS_SCHEMA = struct(pair=BIGINT, feature_a=STRING, feature_b=STRING)
_SIDE_MOMENTS = ("mean", "squares", "low", "high")
_MOMENTS_SCHEMA = struct(
    pair=BIGINT,
    n=DOUBLE,
    products=DOUBLE,
    **{f"{moment}_{side}": DOUBLE for side in "ab" for moment in _SIDE_MOMENTS},
)


def feature_columns(visits: DataFrame) -> list[str]:
    """Return all columns except the visit key, arrival time, split and label columns."""
    return [
        name
        for name in visits.columns
        if name not in (*LABELED_VISIT.names, *SPLIT_COLUMNS)
    ]


def _batch_moments(visits: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute central moments per Arrow batch and feature pair, over pairwise-complete rows.

    This takes a few matrix passes per batch, whereas SQL would need one row per visit and pair.
    """
    output_columns = _MOMENTS_SCHEMA.names

    def compute_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.stack(
                [column.to_numpy(zero_copy_only=False) for column in batch.columns]
            )
            is_valid = np.isfinite(values)
            values = np.where(is_valid, values, 0.0)
            # Entry [j][i] of each moment describes feature i on the rows that also have feature j.
            moments_by_feature = []
            for j, other_valid in enumerate(is_valid):
                both_valid = is_valid & other_valid
                count = both_valid.sum(axis=1)
                mean = values.sum(axis=1, where=both_valid) / np.maximum(count, 1)
                centred = (values - mean[:, None]) * both_valid
                moments_by_feature.append(
                    [
                        count,
                        np.einsum("ij,j->i", centred, centred[j]),
                        mean,
                        np.einsum("ij,ij->i", centred, centred),
                        values.min(axis=1, where=both_valid, initial=np.inf),
                        values.max(axis=1, where=both_valid, initial=-np.inf),
                    ]
                )
            moments = np.array(moments_by_feature).swapaxes(0, 1)
            a, b = np.triu_indices(len(is_valid))
            columns = [np.arange(len(a)), *moments[:, b, a], *moments[2:, a, b]]
            yield pa.record_batch(columns, names=output_columns)

    string_columns = {
        column.name for column in visits.schema if column.dataType == STRING
    }
    cast_exprs = [
        f"double({'NULL' if name in string_columns else name}) AS {name}"
        for name in features
    ]
    return visits.selectExpr(*cast_exprs).mapInArrow(compute_moments, _MOMENTS_SCHEMA)


def compute_feature_correlations(
    visits: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Compute the absolute Pearson correlation of every feature pair, including self-pairs.

    Each pair uses the ``n_visits`` rows that have both values. ``abs_corr`` is null if either
    feature is a string or is constant on those rows. Constant features are detected by comparing
    min and max, which avoids floating-point error.
    """
    names = sorted(features)
    moments = _batch_moments(visits, names).filter("n > 0")
    pair_window = "OVER (PARTITION BY pair)"
    shifted = with_columns(
        moments,
        shift_a=f"mean_a - sum(n * mean_a) {pair_window} / sum(n) {pair_window}",
        shift_b=f"mean_b - sum(n * mean_b) {pair_window} / sum(n) {pair_window}",
    )
    norms = [
        f"sqrt(sum(squares_{side} + n * shift_{side} * shift_{side}))" for side in "ab"
    ]
    pair_stats = summarize(
        shifted,
        ["pair"],
        n_visits="bigint(sum(n))",
        varies="min(low_a) < max(high_a) AND min(low_b) < max(high_b)",
        ratio=f"abs(try_divide(sum(products + n * shift_a * shift_b), {' * '.join(norms)}))",
    )
    pairs = (
        {"pair": pair_id, "feature_a": a, "feature_b": b}
        for pair_id, (a, b) in enumerate(combinations_with_replacement(names, 2))
    )
    return (
        create_small_df(visits.sparkSession, pairs, _PAIRS_SCHEMA)
        .join(pair_stats, "pair", "left")
        .selectExpr(
            "feature_a",
            "feature_b",
            "coalesce(n_visits, 0) AS n_visits",
            "CASE WHEN varies THEN if(ratio > 1, 1, ratio) END AS abs_corr",
        )
    )


@dataclass(frozen=True)
class FeatureSelectionResult:
    """Whether a feature is kept, and its mean absolute correlation with all features."""

    feature: str
    feature_no: int
    mean_abs_corr: float | None
    kept: bool


@dataclass(frozen=True)
class CorrelationMatrix:
    """Non-null correlations keyed by feature pair. Its size does not grow with the row count."""

    values: Mapping[frozenset[str], float]

    @classmethod
    def of(cls, visits: DataFrame, features: Sequence[str]) -> CorrelationMatrix:
        """Compute the matrix for ``features``. ``visits`` should exclude the test split."""
        rows = (
            compute_feature_correlations(visits, features)
            .filter("abs_corr IS NOT NULL")
            .collect()
        )
        return cls(
            {frozenset((row.feature_a, row.feature_b)): row.abs_corr for row in rows}
        )

    def verdicts(
        self, features: Sequence[str], threshold: float
    ) -> list[FeatureSelectionResult]:
        """For each pair above ``threshold``, drop the feature with the higher mean correlation.

        A tie drops the later feature. Pairs are evaluated independently, so a feature that is
        already dropped can still cause another to be dropped.
        """
        means = {}
        for name in features:
            pairs = (frozenset((name, other)) for other in features)
            correlations = [self.values[pair] for pair in pairs if pair in self.values]
            means[name] = fmean(correlations) if correlations else None
        dropped = {
            earlier if means[earlier] - means[later] > _TIE_TOLERANCE else later
            for earlier, later in combinations(features, 2)
            if self.values.get(frozenset((earlier, later)), 0) > threshold
        }
        return [
            FeatureSelectionResult(name, feature_no, means[name], name not in dropped)
            for feature_no, name in enumerate(features, start=1)
        ]

    def prune(self, features: Sequence[str], threshold: float) -> list[str]:
        """Return the features kept by ``verdicts``, in their original order."""
        return [
            result.feature
            for result in self.verdicts(features, threshold)
            if result.kept
        ]
