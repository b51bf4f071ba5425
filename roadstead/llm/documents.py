"""Join narrow per-document results back to the documents while shuffling little text.

A document is identified by ``doc_id`` and a ``checksum`` of its text. Rows that share both are
duplicates of one document. Null ids and ids shared by different texts are handled correctly.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from roadstead.frames import with_columns, union_by_name, summarize
from roadstead.llm.sampling import bounded_sample
from roadstead.operators.joins import LookupTable, broadcast_limit

JOIN_KEYS = ("doc_id", "checksum")
CHECKSUM = "xxhash64(text)"

# A bitmap is a table of indexed 64-bit words. With more ids per word it would prune too few rows.
_BYTES_PER_WORD = 16
_MAX_IDS_PER_WORD = 32


def join_results(
    docs: DataFrame, results: DataFrame, how: str, checksum: str = CHECKSUM
) -> DataFrame:
    """Join ``docs`` with ``results`` on ``JOIN_KEYS``. Other result columns replace same-named ones.

    ``how`` is ``inner``, ``semi``, ``left`` or ``anti``. If the results are too large to broadcast
    but a bitmap of their ids is not, only the documents that pass the bitmap filter are shuffled.
    """
    key_col = f"key_{uuid.uuid4().hex}"
    result_cols = [name for name in results.columns if name not in JOIN_KEYS]

    def with_join_key(df: DataFrame, checksum: str) -> DataFrame:
        return df.withColumn(
            key_col, expr(f"struct(bigint(doc_id) AS id, {checksum} AS checksum)")
        )

    lookup = LookupTable.of(
        with_join_key(results, "checksum").select(key_col, *result_cols)
    )
    docs = with_join_key(docs, checksum).drop(*result_cols)
    n_words = broadcast_limit(docs.sparkSession) // _BYTES_PER_WORD
    if lookup.fits or lookup.rows.count() > n_words * _MAX_IDS_PER_WORD:
        return lookup.attach_to(docs, [key_col], how).drop(key_col)

    candidates_df, unmatched_df = _split_by_bitmap(
        docs, lookup.rows, f"{key_col}.id", n_words
    )
    joined_df = lookup.attach_to(candidates_df, [key_col], how)
    return (
        union_by_name([joined_df, unmatched_df])
        if how in ("left", "anti")
        else joined_df
    ).drop(key_col)


def _split_by_bitmap(
    docs: DataFrame, lookup_df: DataFrame, id_col: str, n_words: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``docs`` into rows whose ``id_col`` may be in ``lookup_df`` and definite non-matches.

    Adjacent ids share a word, so the bitmap stays small when ids are dense.
    """
    word_col, bits_col = (f"{name}_{uuid.uuid4().hex}" for name in ("word", "bits"))
    id_expr = f"coalesce({id_col}, 0L)"
    word_index = {word_col: f"pmod(xxhash64(shiftright({id_expr}, 6)), {n_words})"}
    bit_mask = f"shiftleft(1L, int({id_expr} & 63))"
    bitmap = LookupTable.of(
        summarize(
            with_columns(lookup_df, **word_index),
            [word_col],
            **{bits_col: f"bit_or({bit_mask})"},
        )
    )
    probed_df = bitmap.attach_to(with_columns(docs, **word_index), [word_col]).drop(
        word_col
    )
    is_set = f"(coalesce({bits_col}, 0L) & {bit_mask}) != 0"
    return probed_df.filter(is_set).drop(bits_col), probed_df.filter(
        f"NOT ({is_set})"
    ).drop(bits_col)


def sample_valid_labels(labels: DataFrame, column: str, max_labels: int) -> LookupTable:
    """Return ``doc_id`` and ``label`` for a random sample of up to ``max_labels`` documents.

    Values other than 0 and 1 are ignored, and conflicting labels resolve to 1.
    """
    labels_df = labels.select("doc_id", col(column).cast("int").alias("label"))
    labels_df = summarize(
        labels_df.filter("label IN (0, 1)"), ["doc_id"], label="max(label)"
    )
    return LookupTable.of(bounded_sample(labels_df, "doc_id", max_labels))
