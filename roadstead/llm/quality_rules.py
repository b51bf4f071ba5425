"""Document quality filtering with count-based heuristics and per-language perplexity bands."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from roadstead.frames import with_columns, summarize
from roadstead.llm.documents import CHECKSUM
from roadstead.llm.kneser_ney import KneserNey
from roadstead.llm.tasks import MEGABYTE, Columns, apply_text_udf
from roadstead.llm.texts import WHITESPACE, TextBatch, WordBatch
from roadstead.operators.joins import LookupTable
from roadstead.runtime import materialize

SYMBOLS = b"#*$%&|<>"
COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Whitespace and UTF-8 continuation bytes.
_NOT_A_WORD_CHARACTER = WHITESPACE + bytes(range(0x80, 0xC0))
_UNITS = ("byte", "word")


@dataclass(frozen=True)
class QualityRules:
    """Thresholds that a document must meet.

    A band extends ``fence`` interquartile ranges beyond the quartiles of its language's log
    perplexities, and by at least ``min_fence`` times their median. Short texts have noisy scores,
    so each score is smoothed as if the text had ``benefit_words`` more words of median perplexity.
    """

    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30
    fence: float = 2.0
    min_fence: float = 0.03
    benefit_words: int = 50


def judge_quality(
    docs: DataFrame,
    model: KneserNey | None = None,
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Return each row's ``doc_id``, the counts from ``compute_text_counts``, and:

    - ``base_failed``: whether it has too few words or too many repeated words
    - ``kept``: whether it passes the base rules and falls within both bands for its ``lang``
    - ``reason``: null, ``too_short``, ``repetitive``, ``low_perplexity`` or ``high_perplexity``
    - ``byte_log_perplexity`` and ``word_log_perplexity``: cross-entropy in nats per byte and per
      word, null if there are no words, with bounds in ``byte_band`` and ``word_band``

    Low perplexity indicates boilerplate and high perplexity indicates gibberish. Unless provided,
    the model is fitted on all of ``docs``. The bands are fitted on the documents that pass the base
    rules. A null language gets its own bands. Languages missing from a provided model are checked
    against the base rules only.
    """
    docs = docs.select("doc_id", "text", "lang")
    entropy = (model or KneserNey.fit(docs)).cross_entropy(docs)
    join_key = "struct(doc_id, checksum, lang) AS key"
    counts = _with_counts(docs, rules.repeat_window)
    counts = with_columns(
        counts, checksum=CHECKSUM, n_bytes="coalesce(octet_length(text), 0)"
    )
    metrics = counts.selectExpr(
        join_key, "doc_id", "struct(lang) AS language", "n_bytes", "counts.*"
    )
    metrics = with_columns(
        metrics.join(entropy.selectExpr(join_key, "nats_per_byte"), "key", "left").drop(
            "key"
        ),
        too_short=f"n_words < {rules.min_words}",
        repetitive=f"100 * n_repeat_words > {rules.max_repeat_percent} * n_words",
        base_failed="too_short OR repetitive",
        byte_log_perplexity="if(n_words > 0, nats_per_byte, NULL)",
        word_log_perplexity="try_divide(nats_per_byte * (n_bytes + 1), n_words)",
    )
    evaluated = with_columns(
        _with_perplexity_bands(materialize(metrics), rules),
        reason="""CASE
            WHEN too_short THEN 'too_short'
            WHEN repetitive THEN 'repetitive'
            WHEN byte_level > byte_band.upper OR word_level > word_band.upper THEN 'high_perplexity'
            WHEN byte_level < byte_band.lower OR word_level < word_band.lower THEN 'low_perplexity'
        END""",
        kept="reason IS NULL",
    )
    detail_cols = [
        f"{unit}_{suffix}" for unit in _UNITS for suffix in ("log_perplexity", "band")
    ]
    return evaluated.select(
        "doc_id", *COUNT_COLUMNS, "base_failed", "kept", "reason", *detail_cols
    )


def compute_text_counts(
    docs: DataFrame, repeat_window: int = QualityRules.repeat_window
) -> DataFrame:
    """Return each row's ``doc_id`` and the following counts, all 0 for null or empty text:

    - ``n_words``: tokens split on ASCII whitespace; ``word_chars``: their total code points
    - ``n_symbols``: characters in ``#*$%&|<>``
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line
    - ``n_repeat_words``: words covered by an n-gram (n = ``repeat_window``) repeated in the text
    """
    return _with_counts(docs.select("doc_id", "text"), repeat_window).select(
        "doc_id", "counts.*"
    )


def _with_perplexity_bands(metrics: DataFrame, rules: QualityRules) -> DataFrame:
    """Add the language's byte and word bands, and the smoothed scores to compare against them."""
    # Rounding to 0.1% relative precision keeps cardinality low enough for exact quartiles.
    quartile_exprs = {
        f"{unit}_q": f"percentile(exp(round(ln({unit}_log_perplexity), 3)), array(.25, .5, .75))"
        for unit in _UNITS
    }
    quartiles = summarize(
        metrics.filter("NOT base_failed"), ["language"], **quartile_exprs
    )
    with_bands = LookupTable.of(quartiles).attach_to(metrics, ["language"])
    for unit in _UNITS:
        q1, median, q3 = (f"{unit}_q[{index}]" for index in range(3))
        tolerance = (
            f"greatest({rules.fence} * ({q3} - {q1}), {rules.min_fence} * {median})"
        )
        weight = f"try_divide(n_words, n_words + {rules.benefit_words})"
        band_exprs = {
            f"{unit}_band": f"struct({q1} - {tolerance} AS lower, {q3} + {tolerance} AS upper)",
            f"{unit}_level": f"{median} + {weight} * ({unit}_log_perplexity - {median})",
        }
        with_bands = with_columns(with_bands, **band_exprs)
    return with_bands


def _with_counts(docs: DataFrame, window: int) -> DataFrame:
    schema = ", ".join(f"{name} long" for name in COUNT_COLUMNS)
    count_fn = partial(_count_text_stats, window=window)
    return with_columns(
        docs,
        counts=apply_text_udf(count_fn, schema, "text", portion_bytes=MEGABYTE // 4),
    )


def _count_text_stats(texts: TextBatch, window: int) -> Columns:
    words = texts.words(WHITESPACE)
    lines_per_text = (
        [line for line in text.split(b"\n") if line.strip()] for text in texts
    )
    return {
        "n_words": words.counts,
        "word_chars": [
            len(text.translate(None, _NOT_A_WORD_CHARACTER)) for text in texts
        ],
        "n_symbols": [len(text) - len(text.translate(None, SYMBOLS)) for text in texts],
        "n_dup_lines": [len(lines) - len(set(lines)) for lines in lines_per_text],
        "n_repeat_words": _count_repeat_words(words, window),
    }


def _count_repeat_words(words: WordBatch, window: int) -> np.ndarray:
    """Count the words covered by repeated n-grams in each text.

    N-grams are extended one word at a time, pruning those that occur only once in their text.
    """
    text_indices, (_, word_ids) = words.text_numbers(), words.numbered()
    positions = np.arange(len(word_ids))
    starts = np.flatnonzero(positions + window <= np.cumsum(words.counts)[text_indices])
    ngram_ids = text_indices[starts]
    for offset in range(window):
        ngram_keys = pa.array(ngram_ids << 32 | word_ids[starts + offset])
        ngram_ids = ngram_keys.dictionary_encode().indices.to_numpy().astype(np.int64)
        is_repeated = np.bincount(ngram_ids)[ngram_ids] > 1
        starts = starts[is_repeated]
        ngram_ids = ngram_ids[is_repeated]
    newly_covered = np.minimum(np.diff(starts, append=len(word_ids)), window)
    return np.bincount(text_indices[starts], newly_covered, len(words.counts)).astype(
        np.int64
    )
