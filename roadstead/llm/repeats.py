"""Exact substring deduplication of long passages using a sparse suffix sort.

A window is any ``min_length`` consecutive bytes of a text. Sorting one suffix per window would
shuffle hundreds of times the corpus size, so candidates are pruned first, without losing matches:

1. A window's anchor (minimizer) is its substring of ``min_length // 3`` bytes with the smallest
   rolling hash. Identical windows have identical anchors, and adjacent windows usually share one.
   Consecutive windows that share an anchor form a segment, also called a piece.
2. A segment with a unique anchor has no repeated windows. Up to here, only hashes are shuffled.
3. The remaining segments are extracted and deduplicated, regardless of how many copies exist.
4. Within each anchor's bucket, a suffix sort with hash-based comparisons finds the windows that
   occur only once. All other windows in these segments are repeated.

A bucket with too many distinct segments is split by the anchor's offset within the window.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from xxhash import xxh3_64_intdigest

from roadstead.frames import with_columns, union_by_name, summarize
from roadstead.llm.arrays import distinct, run_start_mask, sizes_to_parent_indices
from roadstead.llm.documents import CHECKSUM, JOIN_KEYS, join_results
from roadstead.llm.expressions import let
from roadstead.llm.suffix_sort import longest_matches
from roadstead.llm.tasks import MEGABYTE, Columns, as_bytes, map_buckets, map_texts
from roadstead.llm.texts import TextBatch
from roadstead.operators.joins import LookupTable
from roadstead.runtime import materialize, materialize_parquet

MIN_LENGTH = 400
MAX_BUCKET_SEGMENTS = 4096

_SPLIT_FACTOR = 4
_CHUNK_BYTES = MEGABYTE // 8
_HASH_MULTIPLIER = 0x9E3779B1
_POSITION_SCHEMA = "doc_id long, checksum long, start int"


def remove_repeats(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    max_bucket_pieces: int = MAX_BUCKET_SEGMENTS,
) -> DataFrame:
    """Remove every byte covered by a repeated substring of at least ``min_length`` bytes.

    All occurrences are removed, including overlapping ones and those within a single text. Matches
    are computed on the original input and never cross document boundaries. A duplicate row counts
    as another occurrence, and null text is treated as empty.

    Returns each row's ``doc_id``, ``n_bytes``, the removed ``spans`` (zero-based ``start`` and
    ``stop`` byte offsets), the ``kept`` bytes, and those bytes decoded as ``text``, with U+FFFD
    replacing truncated characters.
    """
    spans = find_repeats(docs, min_length, max_bucket_pieces)
    with_spans = with_columns(
        join_results(docs.select("doc_id", "text"), spans, "left"),
        content=as_bytes("text"),
        spans="coalesce(spans, array())",
    )
    gaps = (
        "zip_with(concat(array(0), spans.stop), concat(spans.start, array(length(whole))), "
        "(start, stop) -> string(substr(whole, start + 1, stop - start)))"
    )
    deduped = with_columns(
        with_spans, kept=let("whole", "content", f"binary(array_join({gaps}, ''))")
    )
    return deduped.selectExpr(
        "doc_id",
        "bigint(length(content)) AS n_bytes",
        "spans",
        "kept",
        "make_valid_utf8(string(kept)) AS text",
    )


def find_repeats(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    max_bucket_pieces: int = MAX_BUCKET_SEGMENTS,
) -> DataFrame:
    """Return the maximal repeated ``spans`` for each document that has any.

    ``max_bucket_pieces`` limits the bucket size a task has to sort and does not affect the result.
    """
    if min_length < 3:
        raise ValueError("min_length must be at least 3")
    docs = docs.selectExpr("bigint(doc_id) AS doc_id", "text")
    segments = map_texts(
        docs.filter(f"octet_length(text) >= {min_length}"),
        partial(_find_segments, min_length=min_length),
        f"{_POSITION_SCHEMA}, stop int, bucket long",
        "text",
        "doc_id",
        CHECKSUM,
        portion_bytes=_CHUNK_BYTES,
    )
    segments = materialize_parquet(segments)
    shared_anchors = LookupTable.of(
        segments.groupBy("bucket").count().filter("count > 1").drop("count")
    )
    candidates = shared_anchors.attach_to(segments, ["bucket"], "semi")
    candidates = materialize(_collect_boundaries(_changes(candidates, 1)))

    contents = map_texts(
        join_results(docs, candidates, "inner"),
        partial(_extract_distinct_segments, min_length=min_length),
        f"{_POSITION_SCHEMA}, anchor int, content binary, copies long",
        "text",
        "doc_id",
        CHECKSUM,
        "edges",
        portion_bytes=_CHUNK_BYTES,
    )
    contents = with_columns(
        contents, bucket=f"xxhash64(substr(content, anchor + 1, {min_length // 3}))"
    )
    unique_deltas = _changes(
        _find_unique_windows(contents, min_length, max_bucket_pieces), -1
    )
    deltas_expr = (
        "inline(transform(edges, (at, i) -> struct(at AS at, 1 - i % 2 * 2 AS change)))"
    )
    return _merge_spans(
        _collect_boundaries(
            union_by_name(
                [candidates.selectExpr(*JOIN_KEYS, deltas_expr), unique_deltas]
            )
        ),
        min_length,
    )


def _rolling_reduce(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray, int], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values, doubling the covered range at each step."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:], covered)
        covered += step
    return values


def _segment_bounds(texts: TextBatch, min_length: int) -> tuple[np.ndarray, ...]:
    """Return each segment's text index, the start and stop of its window range, and anchor offset.

    Every text must be at least one window long.
    """
    anchor_length = min_length // 3
    hashes = _rolling_reduce(
        texts.codes * np.uint32(_HASH_MULTIPLIER),
        anchor_length,
        lambda left, right, covered: left
        * np.uint32(pow(_HASH_MULTIPLIER, covered, 2**32))
        + right,
    )
    # Pack the position into the low bits so that hash ties resolve to the leftmost position.
    packed = hashes.astype(np.int64) << 31 | np.arange(len(hashes))
    minimizers = _rolling_reduce(
        packed, min_length - anchor_length + 1, lambda a, b, _: np.minimum(a, b)
    )

    text_starts = texts.offsets[:-1]
    window_stops = texts.offsets[1:] - min_length + 1
    bounds = distinct(
        np.concatenate(
            [np.flatnonzero(run_start_mask(minimizers)), text_starts, window_stops]
        )
    )
    text_indices = np.searchsorted(text_starts, bounds[:-1], side="right") - 1
    within_text = bounds[:-1] < window_stops[text_indices]
    starts = bounds[:-1][within_text]
    stops = bounds[1:][within_text]
    return text_indices[within_text], starts, stops, minimizers[starts] & (2**31 - 1)


def _find_segments(
    texts: TextBatch, doc_id: pa.Array, checksum: pa.Array, min_length: int
) -> Columns:
    """Return each segment's window range and anchor hash."""
    text_indices, starts, stops, anchors = _segment_bounds(texts, min_length)
    buckets = (
        xxh3_64_intdigest(texts.data[pos : pos + min_length // 3])
        for pos in anchors.tolist()
    )
    return {
        "doc_id": doc_id.take(text_indices),
        "checksum": checksum.take(text_indices),
        "start": starts - texts.offsets[text_indices],
        "stop": stops - texts.offsets[text_indices],
        "bucket": np.fromiter(buckets, np.uint64).view(np.int64),
    }


def _extract_distinct_segments(
    texts: TextBatch,
    doc_id: pa.Array,
    checksum: pa.Array,
    edges: pa.Array,
    min_length: int,
) -> Columns:
    """Extract distinct segments from runs of windows, each with one location and its count."""
    run_starts, run_stops = edges.flatten().to_numpy().reshape(-1, 2).T
    text_indices = sizes_to_parent_indices(edges.value_lengths().to_numpy() // 2)
    bounds = texts.offsets[text_indices] + np.stack(
        [run_starts, run_stops + min_length - 1]
    )
    runs = TextBatch.of([texts.data[start:stop] for start, stop in bounds.T.tolist()])
    run_indices, starts, stops, anchors = _segment_bounds(runs, min_length)

    occurrences: dict[tuple[int, bytes], list[int]] = {}
    for index, (start, stop, anchor) in enumerate(
        np.transpose([starts, stops, anchors]).tolist()
    ):
        segment_key = anchor - start, runs.data[start : stop + min_length - 1]
        occurrences.setdefault(segment_key, [index, 0])[1] += 1
    first_indices, copies = np.array(list(occurrences.values())).T
    run_indices = run_indices[first_indices]
    return {
        "doc_id": doc_id.take(text_indices[run_indices]),
        "checksum": checksum.take(text_indices[run_indices]),
        "start": run_starts[run_indices]
        + starts[first_indices]
        - runs.offsets[run_indices],
        "anchor": anchors[first_indices] - starts[first_indices],
        "content": [content for _, content in occurrences],
        "copies": copies,
    }


def _find_unique_windows(
    pieces: DataFrame, min_length: int, max_bucket_pieces: int
) -> DataFrame:
    """Return the ``start`` and ``stop`` of runs of windows in ``pieces`` that occur only once."""
    # The location is only used for segments with a single occurrence, so max() is safe.
    aggregations = {name: f"max({name})" for name in (*JOIN_KEYS, "start")} | {
        "copies": "sum(copies)"
    }
    sortable = []
    width = min_length - min_length // 3 + 1
    while True:
        pieces = materialize_parquet(
            summarize(pieces, ["bucket", "anchor", "content"], **aggregations)
        )
        bucket_sizes = pieces.groupBy("bucket").count()
        oversized = LookupTable.of(
            bucket_sizes.filter(f"count > {max_bucket_pieces}").select("bucket")
        )
        if width == 1 or not oversized.size_in_bytes:
            break
        sortable.append(oversized.attach_to(pieces, ["bucket"], "anti"))
        width = -(-width // _SPLIT_FACTOR)
        pieces = _split_into_bands(
            oversized.attach_to(pieces, ["bucket"], "semi"), width, min_length
        )
    return map_buckets(
        union_by_name([*sortable, pieces]),
        partial(_find_unique_boundary_windows, min_length=min_length),
        f"{_POSITION_SCHEMA}, stop int",
        size_of=lambda batch: pc.binary_length(batch["content"]).to_numpy(),
        portion_size=MEGABYTE,
    )


def _split_into_bands(pieces: DataFrame, width: int, min_length: int) -> DataFrame:
    """Split segments into bands of ``width`` windows by the anchor's offset within each window.

    All windows in a band share a substring longer than the anchor, which determines their new
    bucket. At width 1 it is the whole window, so deduplication leaves one segment per bucket.
    """
    min_offset = f"anchor + {min_length} - length(content)"
    banded = pieces.selectExpr(
        "*",
        f"explode(sequence(int(({min_offset}) div {width}), int(anchor div {width}))) AS band",
    )
    banded = with_columns(
        banded,
        near=f"greatest({min_offset}, band * {width})",
        far=f"least(anchor, band * {width} + {width - 1})",
    )
    shared_substring = (
        f"substr(content, anchor - band * {width} + 1, {min_length - width + 1})"
    )
    return banded.selectExpr(
        *JOIN_KEYS,
        "copies",
        "start + anchor - far AS start",
        "far AS anchor",
        f"substr(content, anchor - far + 1, far - near + {min_length}) AS content",
        f"xxhash64(bucket, band, {shared_substring}) AS bucket",
    )


def _find_unique_boundary_windows(pieces: pa.RecordBatch, min_length: int) -> Columns:
    """Return the windows before the first and after the last repeated one in each unique segment.

    Windows in between need no check, since those two overlap and cover their bytes.
    """
    texts = TextBatch.of(pieces["content"].to_pylist())
    start, anchor, copies, bucket = (
        pieces[name].to_numpy() for name in ("start", "anchor", "copies", "bucket")
    )
    starts = texts.offsets[:-1]
    stops = texts.offsets[1:]
    left_len, right_len = longest_matches(
        texts.data, starts, starts + anchor, stops, bucket, min_length
    )

    n_windows = texts.lengths - min_length + 1
    has_match = left_len + right_len > 0
    repeat_starts = np.where(has_match, anchor - left_len, n_windows)
    repeat_stops = np.where(has_match, anchor + right_len - min_length + 1, n_windows)
    run_starts = np.concatenate([start, start + repeat_stops])
    run_stops = np.concatenate([start + repeat_starts, start + n_windows])
    run_indices = np.flatnonzero((run_starts < run_stops) & np.tile(copies == 1, 2))
    key_columns = {
        name: pieces[name].take(run_indices % len(pieces)) for name in JOIN_KEYS
    }
    return {
        **key_columns,
        "start": run_starts[run_indices],
        "stop": run_stops[run_indices],
    }


def _changes(runs: DataFrame, sign: int) -> DataFrame:
    """Convert runs of windows to boundary deltas that mark (``sign`` 1) or unmark (-1) them."""
    return runs.selectExpr(
        *JOIN_KEYS, f"stack(2, start, {sign}, stop, {-sign}) AS (at, change)"
    )


def _collect_boundaries(deltas: DataFrame) -> DataFrame:
    """Collect each document's ``edges``: alternating start and stop offsets of marked windows."""
    net_deltas = summarize(deltas, [*JOIN_KEYS, "at"], change="sum(change)").filter(
        "change != 0"
    )
    return summarize(net_deltas, JOIN_KEYS, edges="sort_array(collect_list(at))")


def _merge_spans(boundaries: DataFrame, min_length: int) -> DataFrame:
    """Merge the byte ranges covered by marked windows into maximal spans."""
    tail_length = min_length - 1
    is_start = f"(at, i) -> i % 2 = 0 AND coalesce(at > get(edges, i - 1) + {tail_length}, true)"
    is_stop = f"(at, i) -> i % 2 = 1 AND coalesce(get(edges, i + 1) > at + {tail_length}, true)"
    to_span = f"(start, stop) -> struct(start AS start, stop + {tail_length} AS stop)"
    spans = f"zip_with(filter(edges, {is_start}), filter(edges, {is_stop}), {to_span})"
    return boundaries.selectExpr(*JOIN_KEYS, f"{spans} AS spans")
