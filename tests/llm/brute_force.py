"""Brute-force reference implementations of the operators, favoring clarity over performance."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Sequence
from itertools import combinations

from xxhash import xxh64_intdigest


def encode_text(text: str | None) -> bytes:
    return (text or "").encode()


def windows(items: Sequence, length: int) -> list[tuple]:
    return [tuple(items[i : i + length]) for i in range(len(items) - length + 1)]


def find_repeated_spans(
    texts: Sequence[str | None], length: int
) -> list[list[tuple[int, int]]]:
    """Return each text's maximal byte spans covered by windows repeated anywhere in ``texts``."""
    contents = [encode_text(text) for text in texts]
    counts = Counter(
        t[i : i + length] for t in contents for i in range(len(t) - length + 1)
    )
    spans = []
    for content in contents:
        duplicate_mask = bytearray(len(content))
        for i in range(len(content) - length + 1):
            if counts[content[i : i + length]] > 1:
                duplicate_mask[i : i + length] = b"x" * length
        spans.append([run.span() for run in re.finditer(b"x+", duplicate_mask)])
    return spans


def simhash(text: str | None, shingle_words: int = 4) -> int:
    words = re.findall(rb"[^\x20\x09-\x0D]+", encode_text(text).lower())
    shingles = windows(words, min(shingle_words, len(words))) if words else []
    hashes = [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_connected_components(
    nodes: Iterable[int], has_edge: Callable[[int, int], bool]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in combinations(list(components), 2):
        if components[a] is not components[b] and has_edge(a, b):
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def text_counts(text: str | None) -> dict[str, int]:
    word_pattern = re.compile(r"[^\x20\x09-\x0D]+")
    words = word_pattern.findall(text or "")
    lines = [line for line in (text or "").split("\n") if word_pattern.search(line)]
    ngrams = windows(words, 8)
    counts = Counter(ngrams)
    repeated = {
        i + n for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for n in range(8)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated),
    }


def plain_words(text: str | None) -> list[bytes]:
    return re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", encode_text(text).lower())


def find_contamination_matches(
    texts: Iterable[str | None], items: Iterable[tuple], ngram_size: int
) -> list[tuple[list[int], list[str]]]:
    """Return each text's contaminated word positions and the IDs of the items it matches."""
    item_ids_by_ngram = defaultdict(set)
    for item_id, item_text in items:
        words = plain_words(item_text)
        for ngram in windows(words, min(ngram_size, len(words))) if words else []:
            item_ids_by_ngram[ngram].add(item_id)
    results = []
    sizes = set(map(len, item_ids_by_ngram))
    for words in map(plain_words, texts):
        matched_positions, matched_ids = set(), set()
        for size in sizes:
            for start, ngram in enumerate(windows(words, size)):
                if ngram in item_ids_by_ngram:
                    matched_positions.update(range(start, start + size))
                    matched_ids |= item_ids_by_ngram[ngram]
        results.append(
            (sorted(matched_positions), sorted(map(str, matched_ids - {None})))
        )
    return results


class KneserNey:
    """Reference byte-level language model with interpolated modified Kneser-Ney smoothing."""

    def __init__(self, texts: Iterable[str | None], order: int) -> None:
        self.order = order
        counts = Counter(ngram for text in texts for ngram in self._grams(text))
        self.followers: dict[tuple, dict[int, int]] = defaultdict(dict)
        self.discounts = {}
        for length in range(order, 0, -1):
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            self.discounts[length] = [
                self._discount(Counter(counts.values()), k) for k in range(4)
            ]
            counts = Counter(ngram[1:] for ngram in counts)

    @staticmethod
    def _discount(n: Counter, k: int) -> float:
        if not n[k] or not n[1] + n[2]:
            return k / 2
        estimate = k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * (n[k + 1] / n[k])
        return estimate if 0 < estimate < k else k / 2

    def _grams(self, text: str | None) -> list[tuple]:
        return windows(
            b"\xfe" * (self.order - 1) + encode_text(text) + b"\xff", self.order
        )

    def chance(self, ngram: tuple) -> float:
        if not ngram:
            return 1 / 255
        backoff_prob = self.chance(ngram[1:])
        followers = self.followers.get(ngram[:-1])
        if not followers:
            return backoff_prob
        discount = self.discounts[len(ngram)]
        count = followers.get(ngram[-1], 0)
        backoff_mass = sum(discount[min(n, 3)] for n in followers.values())
        return (count - discount[min(count, 3)] + backoff_mass * backoff_prob) / sum(
            followers.values()
        )

    def nats_per_byte(self, text: str | None) -> float:
        ngrams = self._grams(text)
        return -sum(math.log(self.chance(ngram)) for ngram in ngrams) / len(ngrams)
