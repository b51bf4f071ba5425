"""Quality classification by comparing compressed sizes under good and bad text dictionaries."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession

from roadstead.frames import with_columns
from roadstead.llm.calibration import Calibration
from roadstead.llm.compression import Codecs, sample_dictionaries
from roadstead.llm.documents import sample_valid_labels
from roadstead.llm.sampling import bounded_sample
from roadstead.llm.tasks import Columns, apply_text_udf
from roadstead.llm.texts import TextBatch
from roadstead.runtime import materialize_parquet

# Before calibration, a margin of 1% corresponds to one unit of log odds.
_LOG_ODDS_PER_MARGIN = 100
# Added to the text length so that small savings on very short texts do not inflate the margin.
_SMOOTHING_BYTES = 32


@dataclass(frozen=True)
class QualityClassifier:
    """Zstandard dictionaries for low- and high-quality text, with a margin-to-score calibration."""

    bad: bytes
    good: bytes
    calibration: Calibration = Calibration()

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        dictionary_bytes: int = 1_000_000,
        max_calibration_docs: int = 10_000,
        max_examples: int = 30_000,
    ) -> QualityClassifier:
        """Train on up to ``max_examples`` documents whose ``quality`` in ``labels`` is 0 or 1.

        Half of the examples supply up to ``dictionary_bytes`` of text per label. Up to
        ``max_calibration_docs`` of the other half calibrate the score. Duplicate texts fall in the
        same split. A label without examples gets an empty dictionary; with no labels, all scores
        are 0.5.
        """
        valid_labels = sample_valid_labels(labels, "quality", max_examples)
        examples = valid_labels.attach_to(
            docs.select("doc_id", "text"), ["doc_id"], "inner"
        )
        examples = materialize_parquet(examples.hint("rebalance"))
        split_expr = "pmod(xxhash64(text), 2)"
        dictionaries = sample_dictionaries(
            examples.filter(f"{split_expr} = 0"), dictionary_bytes
        )
        model = cls(bad=dictionaries.get(0, b""), good=dictionaries.get(1, b""))

        holdout = bounded_sample(
            examples.filter(f"{split_expr} = 1"), "doc_id", max_calibration_docs
        )
        scored = with_columns(
            holdout, verdict=model._verdict(docs.sparkSession)
        ).selectExpr(
            f"{_LOG_ODDS_PER_MARGIN} * verdict.margin AS evidence",
            "label",
            "1 AS weight",
        )
        return replace(model, calibration=Calibration.fit(scored))

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``score`` and ``margin`` for each row.

        The score is the probability that the full text is high quality. The margin is the
        compressed size with the bad dictionary minus that with the good one, per byte of text.
        Null or empty text has margin 0.
        """
        prediction = self._verdict(docs.sparkSession)
        return docs.select("doc_id", prediction.alias("verdict")).select(
            "doc_id", "verdict.*"
        )

    def _verdict(self, spark: SparkSession) -> Column:
        codecs = spark.sparkContext.broadcast(
            Codecs([self.bad, self.good], level=6, min_match=6)
        )
        calibration = self.calibration

        def score_batch(texts: TextBatch) -> Columns:
            bad_sizes, good_sizes = codecs.value.sizes(texts).T
            margin = (bad_sizes - good_sizes) / (texts.lengths + _SMOOTHING_BYTES)
            return {
                "score": calibration.probability(_LOG_ODDS_PER_MARGIN * margin),
                "margin": margin,
            }

        return apply_text_udf(score_batch, "score double, margin double", "text")
