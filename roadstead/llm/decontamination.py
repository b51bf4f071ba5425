"""Detect and remove training documents that overlap with a benchmark.

Each task splits its documents into shards, builds a word-level suffix array per shard, and searches
it for every suffix of every benchmark item. Words are compared exactly rather than by hash, and
document text is not shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import size

from roadstead.frames import with_columns, union_by_name, summarize
from roadstead.llm.arrays import (
    to_list_array,
    distinct,
    sizes_to_offsets,
    run_start_mask,
    sizes_to_parent_indices,
    concat_ranges,
)
from roadstead.llm.documents import CHECKSUM, JOIN_KEYS, join_results
from roadstead.llm.tasks import MEGABYTE, Columns, as_bytes, apply_text_udf
from roadstead.llm.texts import NON_ALPHANUMERIC, TextBatch, WordBatch
from roadstead.llm.word_suffixes import (
    SENTINEL,
    PhraseMatches,
    SuffixArray,
    suffix_lengths,
)
from roadstead.operators.ordering import with_running_totals
from roadstead.runtime import materialize

WINDOW_WORDS = 10
SHARD_BYTES = 4 * MEGABYTE
BLOCK_BYTES = 8 * MEGABYTE

_OVERLAP_SCHEMA = (
    "n_words long, hit_words array<int>, items array<string>, "
    "match_words int, match_start int, match_item string, match_item_start int"
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    shard_bytes: int = SHARD_BYTES,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Find exact word overlaps between each document and a benchmark of ``item_id`` and ``text``.

    Words are runs of letters, digits and non-ASCII characters, with A-Z lowercased; null text has
    no words. A window is ``window_words`` consecutive words of an item, or the whole item if it is
    shorter. Word positions are zero-based. Returns one row per document, even for duplicate rows:

    - ``doc_id``, ``checksum`` and ``n_words``
    - ``hit_words``: the word positions covered by any matching window
    - ``items``: the distinct non-null item ids of those windows, as sorted strings
    - ``longest_match``: its ``n_words``, ``start``, ``item_id`` and ``item_start``, even if it is
      shorter than a window; ties go to the earliest match, and it is null if no word matches

    The benchmark is broadcast in blocks of about ``block_bytes``, with one scan per block.
    """
    texts = docs.select("doc_id", "text")
    overlaps_df = union_by_name(
        with_columns(texts, checksum=CHECKSUM, overlap=overlap).select(
            *JOIN_KEYS, "overlap.*"
        )
        for overlap in _iter_block_overlaps(
            benchmark, window_words, shard_bytes, block_bytes
        )
    )
    match_expr = (
        "struct(match_words AS n_words, match_start AS start, "
        "match_item AS item_id, match_item_start AS item_start)"
    )
    sort_key = "struct(-match_words, match_start, match_item, match_item_start)"
    return summarize(
        overlaps_df,
        JOIN_KEYS,
        n_words="max(n_words)",
        hit_words="sort_array(array_distinct(flatten(collect_set(hit_words))))",
        items="sort_array(array_distinct(array_compact(flatten(collect_set(items)))))",
        longest_match=f"min_by({match_expr}, {sort_key}) FILTER (WHERE match_words > 0)",
    )


def remove_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    shard_bytes: int = SHARD_BYTES,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the rows of ``docs`` that contain no benchmark window, unchanged.

    The first block is applied as a filter, in one scan and without a shuffle, regardless of how
    many rows match. A task holds only one block, so each additional block needs its own scan.
    """
    first_overlap, *other_overlaps = _iter_block_overlaps(
        benchmark, window_words, shard_bytes, block_bytes
    )
    clean_df = docs.filter(size(first_overlap["hit_words"]) == 0)
    if not other_overlaps:
        return clean_df
    contaminated_df = union_by_name(
        docs.filter(size(overlap["hit_words"]) > 0) for overlap in other_overlaps
    )
    return join_results(
        clean_df,
        contaminated_df.selectExpr("doc_id", f"{CHECKSUM} AS checksum").distinct(),
        "anti",
    )


def _iter_block_overlaps(
    benchmark: DataFrame, window_words: int, shard_bytes: int, block_bytes: int
) -> Iterator[Column]:
    """Return one column per benchmark block that computes the block's overlap with ``text``."""
    if window_words < 1:
        raise ValueError("a window needs at least one word")

    def build_overlap_column(block: _BenchmarkBlock) -> Column:
        broadcast_block = benchmark.sparkSession.sparkContext.broadcast(block)
        return apply_text_udf(
            lambda texts: broadcast_block.value.overlap(texts),
            _OVERLAP_SCHEMA,
            "text",
            portion_bytes=shard_bytes,
        )

    return map(build_overlap_column, _blocks(benchmark, window_words, block_bytes))


def _blocks(
    benchmark: DataFrame, window_words: int, block_bytes: int
) -> Iterator[_BenchmarkBlock]:
    """Yield blocks of deduplicated items, ordered by id. An empty benchmark yields one block."""
    items = benchmark.select(
        benchmark["item_id"].cast("string"), as_bytes("text").alias("content")
    )
    items = items.filter("length(content) > 0").distinct()
    items = with_running_totals(
        items, ["item_id", "content"], through="length(content)"
    )
    items = materialize(
        with_columns(items, block=f"(through - length(content)) div {block_bytes}")
    )
    for (block_id,) in sorted(items.select("block").distinct().collect()) or [(0,)]:
        table = items.filter(f"block = {block_id}").toArrow().sort_by("through")
        texts = TextBatch.of(table["content"].to_pylist())
        yield _BenchmarkBlock.of(table["item_id"].combine_chunks(), texts, window_words)


def _tokenize(texts: TextBatch) -> WordBatch:
    return TextBatch(texts.data.lower(), texts.offsets).words(NON_ALPHANUMERIC)


@dataclass(frozen=True)
class _TokenSequence:
    """Concatenated token ids of several texts, with a sentinel after each text."""

    words: np.ndarray
    owners: np.ndarray
    starts: np.ndarray

    @classmethod
    def of(cls, token_ids: np.ndarray, counts: np.ndarray) -> _TokenSequence:
        words = np.insert(token_ids.astype(np.int32), np.cumsum(counts), SENTINEL)
        return cls(
            words,
            sizes_to_parent_indices(counts + 1),
            sizes_to_offsets(counts + 1)[:-1],
        )


@dataclass(frozen=True)
class _BenchmarkBlock:
    """Tokenized benchmark items. ``windows`` holds the window length at each position, or 0."""

    item_ids: pa.Array
    vocabulary: pa.Array
    items: _TokenSequence
    windows: np.ndarray

    @classmethod
    def of(
        cls, item_ids: pa.Array, texts: TextBatch, window_words: int
    ) -> _BenchmarkBlock:
        words = _tokenize(texts)
        vocabulary, token_ids = words.numbered()
        items = _TokenSequence.of(token_ids + 1, words.counts)
        window_lengths = np.minimum(words.counts, window_words)[items.owners].astype(
            np.int32
        )
        return cls(
            item_ids,
            vocabulary,
            items,
            window_lengths * (suffix_lengths(items.words) >= window_lengths),
        )

    def overlap(self, texts: TextBatch) -> Columns:
        """Compute one shard's overlap. Out-of-vocabulary words end any match, so act as sentinels."""
        words = _tokenize(texts)
        token_ids = (
            pc.index_in(words.spelling, self.vocabulary).fill_null(-1).to_numpy()
        )
        shard = _TokenSequence.of(token_ids + 1, words.counts)

        # Per start position: the longest match length, its benchmark position, and the window length.
        match_lengths, item_positions, window_lengths = np.zeros(
            (3, len(shard.words)), np.int32
        )
        text_item_pairs = [np.empty((2, 0), np.int64)]
        for matches in SuffixArray.of(shard.words).search(self.items.words):
            first_item_positions = np.full(
                matches.test_phrases.max() + 1, len(self.windows)
            )
            np.minimum.at(
                first_item_positions, matches.test_phrases, matches.test_positions
            )
            match_lengths[matches.positions] = matches.length
            item_positions[matches.positions] = first_item_positions[matches.phrases]
            is_window = self.windows[matches.test_positions] == matches.length
            if is_window.any():
                is_hit = np.isin(matches.phrases, matches.test_phrases[is_window])
                window_lengths[matches.positions[is_hit]] = matches.length
                text_item_pairs.append(self._quoted(shard, matches, is_window))

        positions = np.arange(len(window_lengths))
        hit_positions = np.flatnonzero(
            np.maximum.accumulate(positions + window_lengths) > positions
        )
        hit_texts = shard.owners[hit_positions]
        text_idx, item_idx = np.unique(np.concatenate(text_item_pairs, axis=1), axis=1)
        best_starts = np.flatnonzero(
            match_lengths
            == np.maximum.reduceat(match_lengths, shard.starts)[shard.owners]
        )
        best_starts = best_starts[run_start_mask(shard.owners[best_starts])]
        return {
            "n_words": words.counts,
            "hit_words": to_list_array(
                hit_texts, hit_positions - shard.starts[hit_texts], len(texts)
            ),
            "items": to_list_array(text_idx, self.item_ids.take(item_idx), len(texts)),
            "match_words": match_lengths[best_starts],
            "match_start": best_starts - shard.starts,
            **self._locate(
                pa.array(
                    item_positions[best_starts], mask=match_lengths[best_starts] == 0
                )
            ),
        }

    def _quoted(
        self, shard: _TokenSequence, matches: PhraseMatches, is_window: np.ndarray
    ) -> np.ndarray:
        """Return the indices of texts (row 0) and items (row 1) that share a window in ``matches``."""
        n_texts = len(shard.starts)
        n_items = len(self.item_ids)
        text_keys = distinct(
            matches.phrases * n_texts + shard.owners[matches.positions]
        )
        item_keys = (
            matches.test_phrases * n_items + self.items.owners[matches.test_positions]
        )
        phrase_ids, item_idx = np.divmod(distinct(item_keys[is_window]), n_items)
        low, high = np.searchsorted(
            text_keys, [phrase_ids * n_texts, (phrase_ids + 1) * n_texts]
        )
        return np.stack(
            [
                text_keys[concat_ranges(low, high)] % n_texts,
                np.repeat(item_idx, high - low),
            ]
        )

    def _locate(self, positions: pa.Array) -> Columns:
        item_idx = pa.array(self.items.owners).take(positions)
        start = pc.subtract(positions, pa.array(self.items.starts).take(item_idx))
        return {"match_item": self.item_ids.take(item_idx), "match_item_start": start}
