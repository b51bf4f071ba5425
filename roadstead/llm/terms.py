"""Selection of label-associated terms and per-document term counting."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from roadstead.frames import with_columns, summarize
from roadstead.llm.arrays import distinct
from roadstead.llm.tasks import MEGABYTE, Columns, map_texts
from roadstead.llm.texts import NON_ALPHANUMERIC, TextBatch
from roadstead.runtime import materialize

LOWERCASE_TEXT = "lower(text)"
# Longer words also count as stems of these lengths, written "stem*", to match unseen inflections.
STEM_BYTES = (4, 5, 6, 7)
# G-test critical values for p = 1e-2, 1e-4 and 1e-6.
_SUGGESTIVE = 6.6
_SIGNIFICANT = 15.1
_DECISIVE = 23.9
_COUNT_COLUMNS = ("ones", "zeros", "words_in_ones", "words_in_zeros")


@dataclass(frozen=True)
class Vocabulary:
    """Words and stems by descending G statistic. An extra, final term ID matches any word."""

    terms: list[bytes]

    @classmethod
    def select(cls, examples: DataFrame, max_terms: int) -> Vocabulary:
        """Select up to ``max_terms`` terms at least twice as frequent for ``label`` 1 as for 0.

        Terms are ranked by a G-test on document frequencies over all examples. A stem too rare to
        pass that test is still selected if its distinct-word counts are highly significant.
        """
        n_pos, n_neg = summarize(
            examples, a="count_if(label = 1)", b="count_if(label = 0)"
        ).first()
        partial_counts = map_texts(
            examples,
            _document_frequencies,
            f"term binary, {', '.join(f'{name} long' for name in _COUNT_COLUMNS)}",
            LOWERCASE_TEXT,
            "label",
            portion_bytes=4 * MEGABYTE,
        )
        counts = summarize(
            partial_counts,
            ["term"],
            **{name: f"double(sum({name}))" for name in _COUNT_COLUMNS},
        )
        scored = with_columns(
            counts, strength=_g_statistic("ones", "zeros", n_pos, n_neg)
        )
        frequency_filter = f"ones >= 2 AND ones * {n_neg} >= 2 * zeros * {n_pos}"
        candidate_filter = f"{frequency_filter} AND strength >= {_SUGGESTIVE}"
        scored = materialize(scored.filter(f"term IS NULL OR {candidate_filter}"))

        n_pos_words, n_neg_words = scored.filter("term IS NULL").select(
            *_COUNT_COLUMNS[2:]
        ).first() or (0, 0)
        word_count_filter = (
            f"words_in_ones * {n_neg_words}D >= 2 * words_in_zeros * {n_pos_words}D "
            f"AND {_g_statistic(*_COUNT_COLUMNS[2:], n_pos_words, n_neg_words)} >= {_DECISIVE}"
        )
        selected = scored.filter(
            f"strength >= {_SIGNIFICANT} OR {word_count_filter}"
        ).dropna()
        ranked = selected.orderBy(desc("strength"), "term")
        return cls([bytes(row["term"]) for row in ranked.take(max_terms)])

    def __len__(self) -> int:
        return len(self.terms) + 1

    def count(self, texts: TextBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return text indices, term IDs and counts, sorted by text and then term.

        For a text with no vocabulary terms, the wildcard term gets a count of 1. Only proportions
        matter, and this gives all such texts the same vector.
        """
        words = texts.words(NON_ALPHANUMERIC)
        unique_words, word_ids = words.numbered()
        text_indices = words.text_numbers()
        vocab_terms = pa.array(self.terms, pa.binary())
        occurrences = []
        for forms in _iter_word_forms(unique_words):
            term_ids = (
                pc.index_in(forms, vocab_terms).fill_null(-1).to_numpy()[word_ids]
            )
            occurrences.append(
                text_indices[term_ids >= 0] * len(self) + term_ids[term_ids >= 0]
            )
        keys, counts = np.unique(np.concatenate(occurrences), return_counts=True)

        nonempty = np.flatnonzero(words.counts)
        wildcard_counts = np.where(
            np.isin(nonempty, keys // len(self)), words.counts[nonempty], 1
        )
        keys = np.append(keys, nonempty * len(self) + len(self.terms))
        order = np.argsort(keys)
        return (
            *np.divmod(keys[order], len(self)),
            np.append(counts, wildcard_counts)[order],
        )

    def whole_words(self, term_ids: np.ndarray) -> list[str]:
        """Decode term IDs to words, skipping stems and the wildcard term."""
        terms = (
            self.terms[term_id]
            for term_id in term_ids.tolist()
            if term_id < len(self.terms)
        )
        return [
            term.decode(errors="replace") for term in terms if not term.endswith(b"*")
        ]


def _iter_word_forms(words: pa.Array) -> Iterator[pa.Array]:
    """Yield the words, then their stems of each length, with nulls where a word is too short."""
    yield words
    for length in STEM_BYTES:
        stems = pc.binary_join_element_wise(
            pc.binary_slice(words, 0, length), b"*", b""
        )
        yield pc.if_else(pc.greater(pc.binary_length(words), length), stems, None)


def _document_frequencies(texts: TextBatch, labels: pa.Array) -> Columns:
    """Count the matching documents and distinct (document, word) pairs per term and label.

    The null term is a wildcard that matches any word.
    """
    words = texts.words(NON_ALPHANUMERIC)
    label_values = labels.to_numpy()
    unique_words, word_ids = words.numbered()
    word_ids, text_indices = _distinct_pairs(word_ids, words.text_numbers())

    def count_by_label(
        term_ids: np.ndarray, row_indices: np.ndarray, n_terms: int
    ) -> np.ndarray:
        pairs = (_distinct_pairs(term_ids, row_indices), (term_ids, row_indices))
        bins = (
            2 * term_ids + 1 - label_values[row_indices]
            for term_ids, row_indices in pairs
        )
        return np.hstack(
            [np.bincount(ids, minlength=2 * n_terms).reshape(-1, 2) for ids in bins]
        )

    terms = [pa.nulls(1, pa.binary())]
    counts = [count_by_label(np.zeros_like(text_indices), text_indices, 1)]
    for forms in _iter_word_forms(unique_words):
        encoded = forms.dictionary_encode()
        term_ids = encoded.indices.fill_null(-1).to_numpy().astype(np.int64)[word_ids]
        terms.append(encoded.dictionary)
        counts.append(
            count_by_label(
                term_ids[term_ids >= 0],
                text_indices[term_ids >= 0],
                len(encoded.dictionary),
            )
        )
    return {
        "term": pa.concat_arrays(terms),
        **dict(zip(_COUNT_COLUMNS, np.concatenate(counts).T)),
    }


def _distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    pairs = distinct(left << 32 | right)
    return pairs >> 32, pairs & 0xFFFFFFFF


def _g_statistic(pos_col: str, neg_col: str, total_pos: float, total_neg: float) -> str:
    """Build SQL for the G statistic comparing two class-count columns with the rest of the data."""
    total_entropy = _entropy(f"{total_pos}D", f"{total_neg}D")
    complement_entropy = _entropy(
        f"{total_pos}D - {pos_col}", f"{total_neg}D - {neg_col}"
    )
    return (
        f"2 * ({total_entropy} - {_entropy(pos_col, neg_col)} - {complement_entropy})"
    )


def _entropy(n_pos: str, n_neg: str) -> str:
    """Build SQL for the binary entropy of two class counts in nats, multiplied by their total."""
    parts = (
        f"({n}) * ln(greatest({n}, 1))" for n in (f"{n_pos} + {n_neg}", n_pos, n_neg)
    )
    return f"({' - '.join(parts)})"
