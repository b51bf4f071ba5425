"""Compression-based text classification using one Zstandard dictionary per class."""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import zstandard as zstd
from pyspark.sql import DataFrame

from roadstead.llm.expressions import let
from roadstead.llm.sampling import bounded_sample
from roadstead.llm.tasks import as_bytes
from roadstead.llm.texts import TextBatch

CHUNK_BYTES = 1024

# Zstandard stores a block raw unless compression saves several bytes. Appending this padding
# ensures that every block is compressed, so the size reflects a match of even one short word.
_PADDING = b" " + bytes(32)


def sample_dictionaries(
    examples: DataFrame, dictionary_bytes: int
) -> dict[str | int, bytes]:
    """Sample up to ``dictionary_bytes`` of chunks per ``label`` from across that label's texts."""
    if dictionary_bytes < 4 * CHUNK_BYTES:
        raise ValueError(f"a dictionary needs at least {4 * CHUNK_BYTES} bytes")
    starts_expr = f"sequence(1, length(whole), {CHUNK_BYTES})"
    chunks_expr = let(
        "whole",
        "content",
        f"transform({starts_expr}, at -> substr(whole, at, {CHUNK_BYTES}))",
    )
    chunks_df = (
        examples.select("doc_id", "label", as_bytes("text").alias("content"))
        .filter("label IS NOT NULL AND length(content) > 0")
        .selectExpr("doc_id", "label", f"posexplode({chunks_expr}) AS (no, piece)")
    )
    sample_df = bounded_sample(
        chunks_df, "doc_id, no", dictionary_bytes, "length(piece)", per="label"
    )
    rows = sample_df.selectExpr("xxhash64(piece)", "label", "piece").collect()
    chunks_by_label = defaultdict(list)
    for _, label, chunk in sorted(
        {(chunk_hash, label, bytes(chunk)) for chunk_hash, label, chunk in rows}
    ):
        chunks_by_label[label].append(chunk)
    return {
        label: b"".join(chunks_by_label[label]) for label in sorted(chunks_by_label)
    }


@dataclass(frozen=True)
class Codecs:
    """Zstandard compressors, one per raw-content dictionary."""

    dictionaries: list[bytes]
    level: int
    min_match: int

    @cached_property
    def _compressors(self) -> list[zstd.ZstdCompressor]:
        params = zstd.ZstdCompressionParameters.from_level(
            self.level,
            source_size=CHUNK_BYTES,
            dict_size=max(map(len, self.dictionaries)),
            min_match=self.min_match,
            write_content_size=False,
        )
        compressors = []
        for content in self.dictionaries:
            zstd_dict = zstd.ZstdCompressionDict(
                _PADDING + content, zstd.DICT_TYPE_RAWCONTENT
            )
            zstd_dict.precompute_compress(compression_params=params)
            compressors.append(
                zstd.ZstdCompressor(dict_data=zstd_dict, compression_params=params)
            )
        return compressors

    def sizes(self, texts: TextBatch, chunk_size: int = CHUNK_BYTES) -> np.ndarray:
        """Return the compressed size of each text (row) under each dictionary (column).

        Texts are compressed in chunks of ``chunk_size`` bytes. Without chunking, a long text would
        soon act as its own dictionary, and only its beginning would distinguish the classes.
        """
        sizes = np.zeros((len(texts), len(self.dictionaries)), np.int64)
        chunked_texts = [
            [
                b" " + text[start : start + chunk_size] + _PADDING
                for start in range(0, len(text), chunk_size)
            ]
            for text in texts
        ]
        for dict_index, compressor in enumerate(self._compressors):
            sizes[:, dict_index] = [
                sum(map(len, map(compressor.compress, chunks)))
                for chunks in chunked_texts
            ]
        return sizes
