"""Batches of texts in a contiguous UTF-8 buffer, with word tokenization."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from roadstead.llm.arrays import sizes_to_offsets, sizes_to_parent_indices

WHITESPACE = b" \t\n\v\f\r"
# All ASCII characters except letters and digits.
NON_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())


@dataclass(frozen=True)
class WordBatch:
    """Flattened words from a batch of texts, with per-text word counts."""

    spelling: pa.Array
    counts: np.ndarray

    def text_numbers(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return sizes_to_parent_indices(self.counts)

    def numbered(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the words, returning the dictionary and each word's index in it."""
        encoded = self.spelling.dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy().astype(np.int64)


@dataclass(frozen=True)
class TextBatch:
    """Concatenated texts, where text ``n`` is ``data[offsets[n] : offsets[n + 1]]``."""

    data: bytes
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[bytes]) -> TextBatch:
        """Concatenate ``texts`` into a batch."""
        return cls(
            b"".join(texts), sizes_to_offsets(np.fromiter(map(len, texts), np.int64))
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[bytes]:
        return (
            self.data[start:stop] for start, stop in pairwise(self.offsets.tolist())
        )

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def codes(self) -> np.ndarray:
        return np.frombuffer(self.data, np.uint8)

    def words(self, separators: bytes) -> WordBatch:
        """Tokenize each text by splitting on any byte in ``separators``, dropping empty tokens."""
        is_word_byte = bytes(code not in separators for code in range(256))
        delimited = separators[:1].join([b"", *self, b""])
        word_mask = np.frombuffer(delimited.translate(is_word_byte), bool)
        starts, stops = np.flatnonzero(word_mask[1:] != word_mask[:-1]).reshape(-1, 2).T

        word_offsets = pa.py_buffer(sizes_to_offsets(stops - starts).astype(np.int32))
        word_data = pa.py_buffer(self.data.translate(None, separators))
        tokens = pa.Array.from_buffers(
            pa.binary(), len(starts), [None, word_offsets, word_data]
        )
        first_word_indices = np.searchsorted(
            starts, self.offsets + np.arange(len(self) + 1)
        )
        return WordBatch(tokens, np.diff(first_word_indices))
