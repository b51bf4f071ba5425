"""Toxicity classification using k-nearest neighbors and TF-IDF cosine similarity.

Abusive language is usually a small part of a text, so neighbors over the full vocabulary match on
topic rather than toxicity. Vectors therefore contain only terms associated with toxicity, plus a
wildcard term that counts all words to distinguish an isolated term in a long text from dense abuse.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession

from roadstead.frames import summarize
from roadstead.llm.arrays import to_list_array, sizes_to_parent_indices
from roadstead.llm.block_max import BlockMaxIndex
from roadstead.llm.calibration import Calibration
from roadstead.llm.documents import sample_valid_labels
from roadstead.llm.sampling import bounded_sample
from roadstead.llm.tasks import Columns, map_batches, apply_text_udf
from roadstead.llm.terms import LOWERCASE_TEXT, Vocabulary
from roadstead.llm.texts import TextBatch
from roadstead.runtime import materialize

TOXICITY_THRESHOLD = 0.3

_EVIDENCE_EXAMPLES = 3
# Added to every cosine distance so that an exact match does not get infinite weight.
_MIN_DISTANCE = 0.05
# Width of the uncalibrated log-odds range, from an all-clean to an all-toxic vote.
_ODDS_RANGE = 8
_PREDICTION_SCHEMA = (
    "score double, words array<string>, "
    "neighbors array<struct<doc_id: long, similarity: double, toxic_share: double>>"
)


@dataclass(frozen=True)
class ExampleIndex:
    """Block-max index of labeled examples, with one entry per distinct term-count vector."""

    idf: np.ndarray
    index: BlockMaxIndex
    doc_id: np.ndarray
    n_examples: np.ndarray
    n_toxic: np.ndarray
    k: int

    @classmethod
    def of(cls, entries: pa.Table, idf: np.ndarray, k: int) -> ExampleIndex:
        """Index rows of ``terms``, ``counts``, ``doc_id``, ``n_examples`` and ``n_toxic``."""
        term_lists, count_lists = (
            entries[name].combine_chunks() for name in ("terms", "counts")
        )
        entry_indices = sizes_to_parent_indices(term_lists.value_lengths().to_numpy())
        term_ids = term_lists.flatten().to_numpy()
        weights = (1 + np.log(count_lists.flatten().to_numpy())) * idf[term_ids]
        weights /= np.sqrt(np.bincount(entry_indices, weights**2))[entry_indices]
        metadata = (
            entries[name].to_numpy() for name in ("doc_id", "n_examples", "n_toxic")
        )
        return cls(
            idf,
            BlockMaxIndex.of(entry_indices, term_ids, weights, len(idf)),
            *metadata,
            k,
        )

    def nearest(
        self, term_ids: np.ndarray, counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return up to ``k + 1`` nearest entries and their cosine similarities.

        The extra entry allows leave-one-out scoring.
        """
        weights = (1 + np.log(counts)) * self.idf[term_ids]
        return self.index.top(term_ids, weights / np.linalg.norm(weights), self.k + 1)

    def vote(
        self, similarities: np.ndarray, n_examples: np.ndarray, n_toxic: np.ndarray
    ) -> float:
        """Compute uncalibrated log odds from the ``k`` nearest examples.

        Votes are weighted by cosine similarity divided by distance. An extra clean vote of weight 1
        acts as a prior so that distant neighbors cannot determine the result alone.
        """
        n_votes = np.clip(self.k - (np.cumsum(n_examples) - n_examples), 0, n_examples)
        weights = n_votes * similarities / (1 - similarities + _MIN_DISTANCE)
        toxic_share = (
            weights @ (n_toxic / np.maximum(n_examples, 1)) / (weights.sum() + 1)
        )
        return _ODDS_RANGE * (toxic_share - 0.5)

    def vote_on_own(self, entries: pa.RecordBatch) -> Columns:
        """Compute leave-one-out votes for the clean and toxic examples in each entry."""
        votes = {"evidence": [], "label": [], "weight": []}
        for entry in entries.to_pylist():
            indices, similarities = self.nearest(
                np.array(entry["terms"], int), np.array(entry["counts"])
            )
            is_self = self.doc_id[indices] == entry["doc_id"]
            n_clean = entry["n_examples"] - entry["n_toxic"]
            for label, weight in enumerate([n_clean, entry["n_toxic"]]):
                if weight:
                    loo_counts = (
                        self.n_examples[indices] - is_self,
                        self.n_toxic[indices] - label * is_self,
                    )
                    votes["evidence"].append(self.vote(similarities, *loo_counts))
                    votes["label"].append(label)
                    votes["weight"].append(weight)
        return votes


@dataclass(frozen=True)
class ToxicityClassifier:
    """A k-NN toxicity classifier that explains each score with the nearest labeled examples."""

    vocabulary: Vocabulary
    examples: ExampleIndex
    calibration: Calibration = Calibration()

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        k: int = 10,
        max_terms: int = 1024,
        max_postings: int = 1_000_000,
        max_examples: int = 1_000_000,
    ) -> ToxicityClassifier:
        """Fit on up to ``max_examples`` documents whose ``toxic`` value in ``labels`` is 0 or 1.

        Up to ``max_terms`` terms are selected from these examples, with IDF computed over all of
        ``docs``. To bound its size, the index holds a random sample of the examples with at most
        ``max_postings`` postings. Scores are calibrated using leave-one-out votes on that sample.
        """
        sc = docs.sparkSession.sparkContext
        valid_labels = sample_valid_labels(labels, "toxic", max_examples)
        docs = docs.selectExpr("bigint(doc_id) AS doc_id", "text")
        vocabulary = Vocabulary.select(
            valid_labels.attach_to(docs, ["doc_id"], "inner"), max_terms
        )
        vectors = materialize(_term_counts(docs, vocabulary))

        labeled = valid_labels.attach_to(vectors, ["doc_id"], "inner")
        entries = summarize(
            bounded_sample(labeled, "doc_id", max_postings, size="size(terms)"),
            ["terms", "counts"],
            doc_id="min(doc_id)",
            n_examples="count(*)",
            n_toxic="sum(label)",
        )
        entries = materialize(entries.orderBy("terms", "counts"))
        model = cls(
            vocabulary,
            ExampleIndex.of(entries.toArrow(), _idf(vectors, len(vocabulary)), k),
        )

        broadcast_index = sc.broadcast(model.examples)
        votes = map_batches(
            entries.repartition(sc.defaultParallelism),
            lambda batch: broadcast_index.value.vote_on_own(batch),
            "evidence double, label int, weight long",
        )
        return replace(model, calibration=Calibration.fit(votes))

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``score``, ``words`` and ``neighbors`` for each row.

        ``score`` is the probability that the full text is toxic, and ``words`` lists its words
        associated with toxicity. ``neighbors`` holds the three nearest distinct examples;
        duplicates appear once, under their smallest ID, and vote with their mean label. A text
        with no words has no neighbors and is scored as if all votes were clean. The same applies
        to every text if the model was fitted without labels.
        """
        prediction = self._verdict(docs.sparkSession)
        return docs.select("doc_id", prediction.alias("verdict")).select(
            "doc_id", "verdict.*"
        )

    def remove_toxic(
        self, docs: DataFrame, threshold: float = TOXICITY_THRESHOLD
    ) -> DataFrame:
        """Return the rows of ``docs`` that score below ``threshold``, unchanged."""
        return docs.filter(self._verdict(docs.sparkSession)["score"] < threshold)

    def _verdict(self, spark: SparkSession) -> Column:
        broadcast_model = spark.sparkContext.broadcast(self)
        return apply_text_udf(
            lambda texts: broadcast_model.value._judge(texts),
            _PREDICTION_SCHEMA,
            LOWERCASE_TEXT,
        )

    def _judge(self, texts: TextBatch) -> Columns:
        examples = self.examples

        @cache
        def score_vector(vector: bytes) -> tuple[float, list[str], list[tuple]]:
            term_ids, counts = np.frombuffer(vector, np.int64).reshape(-1, 2).T
            indices, similarities = examples.nearest(term_ids, counts)
            n_examples = examples.n_examples[indices]
            n_toxic = examples.n_toxic[indices]
            neighbor_cols = (
                examples.doc_id[indices],
                similarities,
                n_toxic / n_examples,
            )
            neighbors = list(
                zip(*(col[:_EVIDENCE_EXAMPLES].tolist() for col in neighbor_cols))
            )
            vote = examples.vote(similarities, n_examples, n_toxic)
            return vote, self.vocabulary.whole_words(term_ids), neighbors

        text_indices, *terms_and_counts = self.vocabulary.count(texts)
        pairs = np.column_stack(terms_and_counts)
        bounds = pairwise(np.searchsorted(text_indices, np.arange(len(texts) + 1)))
        votes, words, neighbors = zip(
            *(score_vector(pairs[a:b].tobytes()) for a, b in bounds)
        )
        scores = self.calibration.probability(np.array(votes))
        return {"score": scores, "words": words, "neighbors": neighbors}


def _term_counts(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    def count_terms(texts: TextBatch) -> Columns:
        text_indices, term_ids, counts = vocabulary.count(texts)
        return {
            "terms": to_list_array(text_indices, term_ids, len(texts)),
            "counts": to_list_array(text_indices, counts, len(texts)),
        }

    vector = apply_text_udf(
        count_terms, "terms array<int>, counts array<int>", LOWERCASE_TEXT
    )
    return docs.select("doc_id", vector.alias("vector")).select("doc_id", "vector.*")


def _idf(vectors: DataFrame, n_terms: int) -> np.ndarray:
    doc_freq = np.zeros(n_terms)
    for term_id, n_docs in (
        vectors.selectExpr("explode(terms) AS t").groupBy("t").count().collect()
    ):
        doc_freq[term_id] = n_docs
    return 1 + np.log((1 + vectors.count()) / (1 + doc_freq))
