"""Temperature-based source mixing: smooth the source weights, then sample documents to match."""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from roadstead.frames import with_columns, summarize
from roadstead.llm.documents import JOIN_KEYS
from roadstead.operators.joins import LookupTable
from roadstead.runtime import materialize

WORD_COUNT = r"regexp_count(text, r'\S+')"

_HAS_WORD = r"text RLIKE r'\S'"
_CHECKSUM = "xxhash64(text, source IS NULL, source)"
# Read order within a source, and a sample's approximate offset in that order, in epochs.
_SORT_KEY = "struct(epoch, turn, draw, doc_id)"
_EPOCH_POSITION = "(epoch + (turn + draw / pow(2, 64) + 0.5) / n_blocks)"
# Default target entropy, as a fraction of the way from the natural to the uniform distribution.
_DEFAULT_SMOOTHING = 0.75
_BISECTION_STEPS = 60


@dataclass(frozen=True)
class _SamplingSchedule:
    """Per-source sampling cutoffs, from which each row's samples can be derived independently."""

    stops: DataFrame
    has_tokens: str
    seed: int

    def uses_of(self, docs: DataFrame) -> DataFrame:
        df = docs.filter(self.has_tokens).drop("epoch", "position")
        df = df.selectExpr(
            "struct(*) AS whole",
            "doc_id",
            f"{_CHECKSUM} AS checksum",
            "struct(source) AS origin",
        )
        assigned_df = _assign_blocks(
            LookupTable.of(self.stops).attach_to(df, ["origin"], "inner"), self.seed
        )
        samples_df = _permute_blocks(assigned_df, "last_use.epoch", self.seed).filter(
            f"{_SORT_KEY} <= last_use"
        )
        return samples_df.selectExpr(
            "whole.*", "epoch", f"{_EPOCH_POSITION} / n_epochs AS position"
        )


@dataclass(frozen=True)
class Mixture:
    """A source mixture: the chosen ``exponent``, its weights' ``entropy`` in bits, and two tables.

    ``sources`` has ``source``, ``n_docs``, ``source_tokens``, ``weight`` and ``quota`` in tokens.
    ``draws`` has one row each time a document is sampled: ``doc_id``, ``checksum``, ``source``,
    ``n_tokens``, ``weight``, zero-based ``epoch``, ``block``, and a ``position`` from 0 to 1.
    Ordered by ``position``, any contiguous range of draws approximates the overall weights.
    """

    exponent: float
    entropy: float
    sources: DataFrame
    draws: DataFrame
    _schedule: _SamplingSchedule

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return the sampled rows of ``docs``, one per sample, with ``epoch`` and ``position`` set.

        These are exactly the samples in ``draws``, in the same order within a source. Rows are
        joined on source alone, so text is shuffled only if the sources cannot be broadcast.
        Here ``position`` assumes equal-sized blocks, so it differs from the value in ``draws`` by
        about ``1 / sqrt(n_docs)`` for each source.
        """
        return self._schedule.uses_of(docs)


def mix_sources(
    docs: DataFrame,
    budget: int | None = None,
    target_entropy: float | None = None,
    max_epochs: float = 4.0,
    tokens: str = WORD_COUNT,
    seed: int = 42,
) -> Mixture:
    """Weight each ``source`` by its token share raised to a power, and sample ``budget`` tokens.

    The exponent is the highest in [0, 1] whose weights reach ``target_entropy`` bits, increased if
    a source would otherwise exceed ``max_epochs``. A budget beyond that many epochs of the corpus
    is not filled. The budget defaults to the corpus size, and the target to three quarters of the
    way to uniform weights. ``tokens`` is a SQL expression for a document's token count.

    Each source is read in full epochs followed by a partial one. It never exceeds its quota, and
    falls short by less than one document. Null counts as a separate source, documents without
    tokens are never sampled, and duplicate rows are sampled as one document of their total size.
    """
    doc_sizes_df = docs.selectExpr(
        "doc_id", f"{_CHECKSUM} AS checksum", "source", f"{tokens} AS size"
    )
    doc_sizes_df = materialize(
        summarize(doc_sizes_df, [*JOIN_KEYS, "source"], n_tokens="sum(bigint(size))")
    )
    doc_sizes_df = with_columns(
        doc_sizes_df.filter("n_tokens > 0"), origin="struct(source)"
    )
    sources = summarize(
        doc_sizes_df, ["origin"], n_docs="count(*)", source_tokens="sum(n_tokens)"
    )
    sources = materialize(sources)

    # Equal-sized sources have equal weight, and n tokens yield fewer than sqrt(2n) distinct sizes.
    size_counts = sorted(
        map(list, sources.groupBy("source_tokens").count().collect())
    ) or [[1, 1]]
    distribution = _SourceSizeDistribution(*np.array(size_counts, float).T)
    budget = round(distribution.total(1)) if budget is None else budget
    exponent = distribution.choose_exponent(budget, target_entropy, max_epochs)
    sources = with_columns(
        sources,
        weight=f"pow(source_tokens, {exponent}D) / {distribution.total(exponent)}D",
        quota=f"floor(least(weight * {budget} * (1 + 1e-13), {max_epochs}D * source_tokens))",
        n_blocks="shiftleft(1L, int(round(log2(n_docs) / 2)))",
    )
    samples_df = _sample_to_quota(doc_sizes_df, LookupTable.of(sources), seed)
    cutoffs_df = summarize(
        samples_df,
        ["origin", "n_blocks"],
        last_use=f"max({_SORT_KEY})",
        n_epochs=f"max(greatest(quota / source_tokens, {_EPOCH_POSITION}))",
    )
    return Mixture(
        exponent,
        distribution.entropy(exponent),
        sources.select("origin.source", "n_docs", "source_tokens", "weight", "quota"),
        samples_df.select(
            *JOIN_KEYS, "source", "n_tokens", "weight", "epoch", "block", "position"
        ),
        _SamplingSchedule(
            cutoffs_df,
            _HAS_WORD if tokens == WORD_COUNT else f"bigint({tokens}) > 0",
            seed,
        ),
    )


@dataclass(frozen=True)
class _SourceSizeDistribution:
    """Distinct source sizes in tokens, and the number of sources of each size."""

    sizes: np.ndarray
    counts: np.ndarray

    def total(self, exponent: float) -> float:
        return float(self.counts @ self.sizes**exponent)

    def weights(self, exponent: float) -> np.ndarray:
        return self.sizes**exponent / self.total(exponent)

    def entropy(self, exponent: float) -> float:
        weights = self.weights(exponent)
        return float(self.counts @ (weights * np.log2(1 / weights)))

    def most_epochs(self, exponent: float, budget: int) -> float:
        return (budget * self.weights(exponent) / self.sizes).max()

    def choose_exponent(
        self, budget: int, target_entropy: float | None, max_epochs: float
    ) -> float:
        """Bisect for the exponent. Entropy and epoch count both fall monotonically as it rises."""
        if target_entropy is None:
            natural_entropy = self.entropy(1)
            target_entropy = natural_entropy + _DEFAULT_SMOOTHING * (
                math.log2(self.counts.sum()) - natural_entropy
            )
        return max(
            _bisect_boundary(lambda exponent: self.entropy(exponent) >= target_entropy),
            _bisect_boundary(
                lambda exponent: self.most_epochs(exponent, budget) > max_epochs
            ),
        )


def _bisect_boundary(predicate: Callable[[float], bool]) -> float:
    """Find the point in [0, 1] up to which ``predicate`` is true, by bisection."""
    low, high = 0.0, 1.0
    for _ in range(_BISECTION_STEPS):
        middle = (low + high) / 2
        low, high = (middle, high) if predicate(middle) else (low, middle)
    return low


def _sample_to_quota(
    doc_sizes_df: DataFrame, sources: LookupTable, seed: int
) -> DataFrame:
    """Hash each source into blocks, permute the blocks per epoch, and truncate at the quota.

    The block count roughly equals the documents per block, so window partitions over either blocks
    or documents hold at most about ``sqrt(n_docs)`` rows.
    """
    assigned_df = _assign_blocks(sources.attach_to(doc_sizes_df, ["origin"]), seed)
    block_window = (
        "PARTITION BY origin, block ORDER BY draw, doc_id ROWS UNBOUNDED PRECEDING"
    )
    doc_offsets_df = with_columns(
        assigned_df, end_in_block=f"sum(n_tokens) OVER ({block_window})"
    )

    block_cols = ["origin", "block", "n_blocks", "source_tokens", "quota"]
    blocks_df = summarize(assigned_df, block_cols, size="sum(n_tokens)")
    blocks_df = _permute_blocks(blocks_df, "int(quota div source_tokens)", seed)
    epoch_window = "PARTITION BY origin, epoch ORDER BY turn"
    start_expr = f"epoch * source_tokens + sum(size) OVER ({epoch_window}) - size"
    blocks_df = blocks_df.selectExpr(
        "origin", "block", "epoch", "turn", f"{start_expr} AS block_start"
    )

    samples_df = with_columns(
        doc_offsets_df.join(blocks_df, ["origin", "block"]),
        through="block_start + end_in_block",
    )
    return with_columns(
        samples_df.filter("through <= quota"),
        position="(through - n_tokens / 2) / quota",
    )


def _assign_blocks(df: DataFrame, seed: int) -> DataFrame:
    """Assign each document a ``block`` and a random sort key (``draw``) within that block."""
    return with_columns(
        df, draw=f"xxhash64({seed}, doc_id, checksum)", block="pmod(draw, n_blocks)"
    )


def _permute_blocks(df: DataFrame, last_epoch: str, seed: int) -> DataFrame:
    """Explode rows by ``epoch`` and add ``turn``, their block's read order within that epoch.

    The number of blocks is a power of two, so any odd stride produces a full permutation.
    """
    stride, offset = (
        f"pmod(xxhash64({seed}, origin, epoch, {salt}), n_blocks)" for salt in (0, 1)
    )
    df = df.selectExpr("*", f"explode(sequence(0, {last_epoch})) AS epoch")
    return with_columns(df, turn=f"(block * ({stride} | 1) + {offset}) % n_blocks")
