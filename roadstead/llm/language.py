"""Compression-based language identification."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from roadstead.llm.compression import Codecs, sample_dictionaries
from roadstead.llm.sampling import bounded_sample
from roadstead.llm.tasks import Columns, apply_text_udf
from roadstead.llm.texts import TextBatch
from roadstead.runtime import materialize_parquet

UNDETERMINED = "und"

_HAS_LETTER = r"coalesce(text RLIKE r'\p{L}', false)"
_CHUNK_BYTES = 8192
# Random variation in a compressed size is about a quarter of its square root.
_NOISE = 0.25


@dataclass(frozen=True)
class LanguageIdentifier:
    """One raw-text zstandard dictionary per language, in descending order of language frequency."""

    dictionaries: dict[str, bytes]

    @classmethod
    def fit(
        cls, docs: DataFrame, dictionary_bytes: int = 240_000, max_examples: int = 5_000
    ) -> LanguageIdentifier:
        """Build the dictionaries from the ``text`` and ``lang`` columns.

        Each language uses up to ``dictionary_bytes`` from a random sample of ``max_examples``
        documents. Rows without a language or text contribute no dictionary content.
        """
        examples_df = docs.selectExpr("doc_id", "lang AS label", "text").filter(
            "label IS NOT NULL"
        )
        sample_df = bounded_sample(examples_df, "doc_id", max_examples, per="label")
        sample_df = materialize_parquet(sample_df.hint("rebalance"))
        dictionaries = sample_dictionaries(sample_df, dictionary_bytes)
        supported_df = examples_df.filter(examples_df["label"].isin(*dictionaries))
        counts = dict(supported_df.groupBy("label").count().collect())
        langs_by_frequency = sorted(dictionaries, key=lambda lang: -counts[lang])
        return cls({lang: _lower(dictionaries[lang]) for lang in langs_by_frequency})

    def identify(self, docs: DataFrame, min_margin: float = 0.02) -> DataFrame:
        """Predict each row's language as the one whose dictionary best compresses its full text.

        Returns ``doc_id`` and:

        - ``best_lang``: that language; ties go to the one more frequent in training
        - ``score``: confidence relative to the other languages, from 0 to 1
        - ``margin``: the fraction of bytes saved compared with the runner-up
        - ``lang``: ``best_lang``, or ``und`` if the margin is below ``min_margin``

        Text that is null or has no letters gets ``und`` with score 0, as does all text if the model
        has no languages. A single language is compared against compression without a dictionary.
        """
        labels = np.array([*self.dictionaries, UNDETERMINED], object)
        n_languages = len(self.dictionaries)
        dictionaries = [*self.dictionaries.values()] + [b""] * (2 - n_languages)
        codecs = docs.sparkSession.sparkContext.broadcast(
            Codecs(dictionaries, level=5, min_match=4)
        )

        def predict_batch(texts: TextBatch, has_letter: pa.Array) -> Columns:
            sizes = np.maximum(codecs.value.sizes(texts, _CHUNK_BYTES), 1)
            best_idx = sizes[:, : max(n_languages, 1)].argmin(axis=1)
            is_best = np.arange(sizes.shape[1]) == best_idx[:, None]
            best_size = sizes[is_best][:, None]
            other_sizes = sizes[~is_best].reshape(len(texts), -1)
            odds_against = np.exp(
                (best_size - other_sizes) / (_NOISE * np.sqrt(best_size))
            ).sum(axis=1)

            is_scorable = has_letter.to_numpy(zero_copy_only=False) & (n_languages > 0)
            margin = is_scorable * (1 - best_size / other_sizes).min(axis=1)
            return {
                "best_lang": labels[np.where(is_scorable, best_idx, -1)],
                "score": is_scorable / (1 + odds_against),
                "margin": margin,
                "lang": labels[
                    np.where(is_scorable & (margin >= min_margin), best_idx, -1)
                ],
            }

        schema = "best_lang string, score double, margin double, lang string"
        prediction = apply_text_udf(predict_batch, schema, "lower(text)", _HAS_LETTER)
        return docs.select("doc_id", prediction.alias("verdict")).select(
            "doc_id", "verdict.*"
        )


def _lower(content: bytes) -> bytes:
    return content.decode(errors="ignore").lower().encode()
