"""Byte-level n-gram language models with interpolated modified Kneser-Ney smoothing.

See Chen and Goodman, "An Empirical Study of Smoothing Techniques for Language Modeling" (1998).
Byte n-grams need no tokenizer and have no out-of-vocabulary words. There are also far fewer of
them than word n-grams, so all are counted without pruning.

Each n-gram is packed into one integer: language index, then length (4 bits), then bytes (48 bits).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_position, expr, lit

from roadstead.errors import ValidationError
from roadstead.frames import with_columns, union_by_name, summarize
from roadstead.llm.documents import CHECKSUM, JOIN_KEYS
from roadstead.llm.tasks import MEGABYTE, Columns, map_texts, apply_text_udf
from roadstead.llm.texts import TextBatch
from roadstead.operators.joins import LookupTable
from roadstead.runtime import materialize

ORDER = 5
MAX_ORDER = 6
MAX_LANGUAGES = 2047
MAX_SHARD_ENTRIES = 4_000_000

# Neither byte occurs in UTF-8. Texts are left-padded with BEGIN and terminated with END.
BEGIN, END = 0xFE, 0xFF
N_SYMBOLS = 255

_LENGTH, _LANGUAGE = 48, 52
_BYTES_MASK = (1 << _LENGTH) - 1
# An odd multiplier distributes n-grams evenly, with no hash collisions.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class SortedHashes:
    """Values keyed by sorted n-gram hashes, ending with a sentinel hash that matches no n-gram."""

    hashes: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, ngrams: np.ndarray, probs: np.ndarray) -> SortedHashes:
        """Store the negative log probability of each distinct n-gram."""
        hashes, first_idx = np.unique(
            ngrams.view(np.uint64) * _HASH_MULTIPLIER, return_index=True
        )
        values = np.append(-np.log(probs[first_idx]), 0).astype(np.float32)
        return cls(np.append(hashes, ~np.uint64(0)), values)

    @cached_property
    def _directory(self) -> tuple[np.uint64, np.ndarray]:
        """The prefix shift and each hash prefix's start offset. Most hashes have a unique prefix."""
        shift = np.uint64(63 - len(self.hashes).bit_length())
        sizes = np.diff((self.hashes >> shift).view(np.int64), prepend=-1)
        return shift, np.repeat(np.arange(len(self.hashes), dtype=np.int32), sizes)

    def find(self, ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each n-gram's value (0 if missing) and a mask of the n-grams found."""
        query_hashes, (shift, starts) = (
            ngrams.view(np.uint64) * _HASH_MULTIPLIER,
            self._directory,
        )
        slots = starts[(query_hashes >> shift).view(np.int64)].astype(np.int64)
        pending = np.flatnonzero(self.hashes[slots] < query_hashes)
        while len(pending):
            slots[pending] += 1
            pending = pending[self.hashes[slots[pending]] < query_hashes[pending]]
        found = self.hashes[slots] == query_hashes
        return self.values[slots] * found, found


@dataclass(frozen=True)
class Shard:
    """A model partition that scores the bytes whose shard key is in ``routes``.

    The shard key (route) is the language and the two preceding bytes. Backoff preserves it down to
    trigrams, and the few shorter n-grams are replicated to every shard of their language, so each
    byte can be scored by a single shard.
    """

    order: int
    routes: range
    grams: SortedHashes
    contexts: SortedHashes

    @classmethod
    def of(cls, order: int, routes: range, entries: pa.Table) -> Shard:
        """Precompute interpolated probabilities, so a seen n-gram takes a single lookup."""
        ngrams, discounted_probs, backoff_weights = (
            column.to_numpy() for column in entries.sort_by("gram").columns
        )
        probs = discounted_probs + backoff_weights / N_SYMBOLS
        for length in range(2, order + 1):
            ngram_idx = np.flatnonzero(ngrams >> _LENGTH & 15 == length)
            backoff_idx = np.searchsorted(
                ngrams, _drop_first_byte(ngrams[ngram_idx], length)
            )
            probs[ngram_idx] = (
                discounted_probs[ngram_idx]
                + backoff_weights[ngram_idx] * probs[backoff_idx]
            )
        contexts = SortedHashes.of(_drop_last_byte(ngrams), backoff_weights)
        return cls(order, routes, SortedHashes.of(ngrams, probs), contexts)

    def surprise(self, ngrams: np.ndarray, length: int) -> np.ndarray:
        """Return the negative log probability of each n-gram's last byte given its context."""
        if not length:
            return np.full(len(ngrams), np.log(N_SYMBOLS), np.float32)
        nats, found = self.grams.find(ngrams)
        if not found.all():
            unseen = ngrams[~found]
            backoff_penalty, _ = self.contexts.find(_drop_last_byte(unseen))
            nats[~found] = backoff_penalty + self.surprise(
                _drop_first_byte(unseen, length), length - 1
            )
        return nats

    def score(self, texts: TextBatch, languages: pa.Array) -> Columns:
        """Return, per text, the number of bytes this shard scores and their total surprisal."""
        ngrams, starts = _extract_ngrams(texts, languages, self.order)
        routes = (ngrams >> _LANGUAGE) << 16 | (ngrams >> 8) & 0xFFFF
        in_shard = (
            (routes >= self.routes.start)
            & (routes < self.routes.stop)
            & (ngrams & 0xFF != BEGIN)
        )
        nats = np.zeros(len(ngrams))
        nats[in_shard] = self.surprise(ngrams[in_shard], self.order)
        n_symbols = np.add.reduceat(in_shard, starts, dtype=np.int64)
        return {"nats": np.add.reduceat(nats, starts), "n_symbols": n_symbols}


@dataclass(frozen=True)
class KneserNey:
    """One model per language, stored as a table of ``gram``, ``own``, ``freed`` and ``route``.

    An n-gram's probability is its discounted probability (``own``) plus its context's backoff
    weight (``freed``) times the probability of the next lower-order n-gram.
    """

    order: int
    languages: list[str]
    entries: DataFrame

    @classmethod
    def fit(cls, docs: DataFrame, order: int = ORDER) -> KneserNey:
        """Fit on all n-grams of ``text``, grouped by ``lang``. Null counts as a separate language."""
        if not 3 <= order <= MAX_ORDER:
            raise ValueError(f"the order must be from 3 to {MAX_ORDER}")
        languages_df = docs.select(_language().alias("lang")).distinct().orderBy("lang")
        languages = [name for (name,) in languages_df.take(MAX_LANGUAGES + 1)]
        if len(languages) > MAX_LANGUAGES:
            raise ValidationError(f"the documents have over {MAX_LANGUAGES} languages")

        counts = map_texts(
            docs,
            partial(_count_ngrams, order=order),
            "gram long, n long",
            "text",
            _language_index(languages),
            portion_bytes=2 * MEGABYTE,
        )
        highest_order_df = materialize(summarize(counts, ["gram"], n="sum(n)"))
        counts = materialize(
            highest_order_df.unionByName(_continuation_counts(highest_order_df, order))
        )
        return cls(
            order,
            languages,
            materialize(with_columns(_discount(counts), route=_SHARD_KEY)),
        )

    def cross_entropy(
        self, docs: DataFrame, max_shard_entries: int = MAX_SHARD_ENTRIES
    ) -> DataFrame:
        """Return ``doc_id``, ``checksum``, ``lang`` and ``nats_per_byte`` for each document.

        The score includes the end marker. The model is broadcast in shards of about
        ``max_shard_entries``, and each shard scans the documents in its languages once. Documents
        in a language without a model are omitted.
        """
        docs = docs.select(
            "doc_id", "text", "lang", _language_index(self.languages).alias("no")
        )

        def score_with_shard(shard: Shard) -> DataFrame:
            broadcast_shard = docs.sparkSession.sparkContext.broadcast(shard)
            partial_score = apply_text_udf(
                lambda *batch: broadcast_shard.value.score(*batch),
                "nats double, n_symbols long",
                "text",
                "no",
                portion_bytes=MEGABYTE // 16,
            )
            shard_docs = docs.filter(_language_range_filter("no", shard.routes))
            return with_columns(
                shard_docs, checksum=CHECKSUM, part=partial_score
            ).select(*JOIN_KEYS, "lang", "part.*")

        partial_scores_df = union_by_name(
            map(score_with_shard, self.shards(max_shard_entries))
        )
        return summarize(
            partial_scores_df,
            [*JOIN_KEYS, "lang"],
            nats_per_byte="sum(nats) / sum(n_symbols)",
        )

    def shards(self, max_entries: int = MAX_SHARD_ENTRIES) -> Iterator[Shard]:
        """Collect the model as sorted hash arrays, one shard key range at a time."""
        n_shards = -(-self.entries.count() // max_entries)
        quantiles = [i / n_shards for i in range(1, n_shards)]
        split_points = (
            self.entries.approxQuantile("route", quantiles, 0.01 / n_shards)
            if quantiles
            else []
        )
        for bounds in pairwise(
            sorted({0, *map(int, split_points), MAX_LANGUAGES << 16})
        ):
            routes = range(*bounds)
            in_range = f"route >= {routes.start} AND route < {routes.stop}"
            in_language = _language_range_filter(
                f"shiftright(gram, {_LANGUAGE})", routes
            )
            shard_df = self.entries.filter(f"coalesce({in_range}, {in_language})")
            yield Shard.of(
                self.order, routes, shard_df.select("gram", "own", "freed").toArrow()
            )


def _language() -> Column:
    return expr("coalesce(string(lang), '')")


def _language_index(languages: list[str]) -> Column:
    return array_position(lit(languages).cast("array<string>"), _language()) - 1


def _language_range_filter(language: str, routes: range) -> str:
    return f"{language} BETWEEN {routes[0] >> 16} AND {routes[-1] >> 16}"


def _extract_ngrams(
    texts: TextBatch, languages: pa.Array, order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return all n-grams and each text's offset. N-grams ending in ``BEGIN`` belong to no text."""
    prefix = bytes([BEGIN] * (order - 1))
    suffix = bytes([END])
    padded = TextBatch.of([prefix + text + suffix for text in texts])
    byte_windows = np.ndarray(
        len(padded.data), ">u8", padded.data + prefix + bytes(8), strides=(1,)
    )
    headers = languages.to_numpy() << _LANGUAGE | order << _LENGTH
    ngrams = (byte_windows >> np.uint64(64 - 8 * order)).view(np.int64)
    ngrams |= np.repeat(headers, padded.lengths)
    return ngrams, padded.offsets[:-1]


def _drop_first_byte(ngrams: np.ndarray, length: int) -> np.ndarray:
    return (ngrams - (1 << _LENGTH)) & ~(0xFF << 8 * (length - 1))


def _drop_last_byte(ngrams: np.ndarray) -> np.ndarray:
    return ((ngrams & ~_BYTES_MASK) - (1 << _LENGTH)) | ((ngrams & _BYTES_MASK) >> 8)


def _count_ngrams(texts: TextBatch, languages: pa.Array, order: int) -> Columns:
    ngrams, counts = np.unique(
        _extract_ngrams(texts, languages, order)[0], return_counts=True
    )
    within_text = ngrams & 0xFF != BEGIN
    return {"gram": ngrams[within_text], "n": counts[within_text]}


def _suffix_sql(length: str | int) -> str:
    """Return SQL that truncates ``gram`` to its last ``length`` bytes."""
    header = f"shiftleft(shiftright(gram, {_LANGUAGE}) * 16 + {length}, {_LENGTH})"
    return f"({header} | (gram & (shiftleft(1L, int(8 * ({length}))) - 1)))"


_GRAM_LENGTH = f"(shiftright(gram, {_LENGTH}) & 15)"
_BACKOFF_GRAM = _suffix_sql(f"{_GRAM_LENGTH} - 1")
_CONTEXT = (
    f"((gram & {~_BYTES_MASK}) - {1 << _LENGTH}) | shiftright(gram & {_BYTES_MASK}, 8)"
)
_SHARD_KEY = (
    f"CASE WHEN {_GRAM_LENGTH} > 2 "
    f"THEN shiftleft(shiftright(gram, {_LANGUAGE}), 16) | (shiftright(gram, 8) & 65535) END"
)


def _continuation_counts(highest_order_df: DataFrame, order: int) -> DataFrame:
    """Count the distinct bytes that precede each lower-order n-gram."""
    suffixes = ", ".join(_suffix_sql(length) for length in range(2, order + 1))
    ngrams_df = highest_order_df.selectExpr(
        f"explode(array({suffixes})) AS gram"
    ).distinct()
    return summarize(
        ngrams_df.selectExpr(f"{_BACKOFF_GRAM} AS gram"), ["gram"], n="count(*)"
    )


def _discount(counts: DataFrame) -> DataFrame:
    """Compute each n-gram's discounted probability (``own``) and backoff weight (``freed``).

    Each language and length has three discounts, for counts of 1, 2 and 3+. If the data is too
    sparse to estimate one, it defaults to half that count. A context has at most 256 n-grams.
    """
    counts = with_columns(counts, head=f"shiftright(gram, {_LENGTH})", context=_CONTEXT)
    counts_of_counts = summarize(
        counts, ["head"], **{f"n{k}": f"count_if(n = {k})" for k in (1, 2, 3, 4)}
    )
    base_discount = "try_divide(n1, n1 + 2 * n2)"
    estimates = ", ".join(
        f"{k} - {k + 1} * {base_discount} * try_divide(n{k + 1}, n{k})"
        for k in (1, 2, 3)
    )
    discounts_expr = f"transform(array({estimates}), (d, i) -> if(d > 0 AND d < i + 1, d, (i + 1) / 2))"
    discounts = LookupTable.of(
        counts_of_counts.selectExpr("head", f"{discounts_expr} AS discounts")
    )
    discounted_df = with_columns(
        discounts.attach_to(counts, ["head"]), d="discounts[int(least(n, 3)) - 1]"
    )
    context_total = "sum(n) OVER (PARTITION BY context)"
    return discounted_df.selectExpr(
        "gram",
        f"float((n - d) / {context_total}) AS own",
        f"float(sum(d) OVER (PARTITION BY context) / {context_total}) AS freed",
    )
