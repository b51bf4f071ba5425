"""Test substring deduplication with sparse suffix sorting against a brute-force window comparison."""

import hashlib
import os
import random

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from roadstead.llm import queries
from roadstead.llm.repeats import remove_repeats
from roadstead.llm.suffix_sort import SuffixOrder
from tests.builders import records
from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, generate_text


def sort_all_suffixes(data, bases=None):
    starts = np.arange(len(data))
    return SuffixOrder.of(
        data, starts, np.full(len(data), len(data)), 0 * starts, bases
    )


def without(text, spans):
    encoded = brute_force.encode_text(text)
    bounds = [0, *(pos for span in spans for pos in span), None]
    return b"".join(
        encoded[start:stop] for start, stop in zip(bounds[::2], bounds[1::2])
    )


def assert_matches_brute_force(spark, texts, min_length, **options):
    actual = records(
        remove_repeats(make_documents(spark, texts), min_length, **options), "doc_id"
    )
    expected = brute_force.find_repeated_spans(texts, min_length)
    assert [
        [tuple(span.values()) for span in row["spans"]] for row in actual
    ] == expected
    assert [row["kept"] for row in actual] == list(map(without, texts, expected))
    return actual


@settings(deadline=None)
@given(st.text("ab\0", min_size=1, max_size=70).map(str.encode))
def test_suffix_sort_returns_sorted_order_and_common_prefix_lengths(data):
    result = sort_all_suffixes(data)
    expected = sorted(data[pos:] for pos in range(len(data)))
    assert [data[pos:] for pos in result.order] == expected
    lcp_lengths = [
        len(os.path.commonprefix(pair)) for pair in zip(expected, expected[1:])
    ]
    assert result.shared.tolist() == [-1, *lcp_lengths]


def test_suffix_sort_detects_hash_collision_and_retries():
    # With base 1 the hash is the sum of the bytes, so all anagrams collide.
    data = b"abbabaabbaababbabaababbaabbabaab"
    with pytest.raises(ValueError, match="collide"):
        sort_all_suffixes(data, bases=[1])
    order = sort_all_suffixes(data, bases=[1, 48271]).order
    assert [data[pos:] for pos in order] == sorted(
        data[pos:] for pos in range(len(data))
    )


@pytest.mark.parametrize(
    ("length", "bucket"), [(3, 4096), (14, 4096), (14, 2), (40, 3)]
)
def test_matches_brute_force_on_mutated_copies_across_bucket_sizes(
    spark, length, bucket
):
    rng = random.Random(length)
    original = rng.choices("ab", k=150)
    texts = [
        "".join(rng.choice("ab") if rng.random() < 0.1 else c for c in original[start:])
        for start in range(0, 150, 4)
    ]
    assert_matches_brute_force(spark, texts, length, max_bucket_pieces=bucket)


@pytest.mark.usefixtures("as_if_large")
def test_handles_min_length_overlaps_and_document_boundaries(spark):
    shared_text = generate_text(1, 200)[:400]
    short_text = generate_text(2, 200)[:399]
    split_text = generate_text(3, 200)[:600]
    texts = [
        *(f"{delimiter}{shared_text}{delimiter}" for delimiter in "12"),
        *(f"{delimiter}{short_text}{delimiter}" for delimiter in "34"),
        *(split_text[:300], split_text[300:], split_text),
        *("y" * 401, "z" * 400),
        *(generate_text(4, 100) + suffix for suffix in "éè"),
        *EDGE_CASE_TEXTS,
    ]
    actual = assert_matches_brute_force(spark, texts, 400)
    assert [row["text"] for row in actual[:11]] == [
        "11",
        "22",
        *texts[2:7],
        "",
        texts[8],
        *"��",
    ]


def test_repeated_passages_query_matches_brute_force(spark, data_dir):
    dataset_dir = data_dir / "sf0.001"
    texts = (
        pq.read_table(dataset_dir / "documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )
    expected = brute_force.find_repeated_spans(texts, 400)
    actual = records(queries.repeated_passages(spark, str(dataset_dir)), "doc_id")
    assert any(expected)
    for row, text, spans in zip(actual, texts, expected, strict=True):
        remaining_bytes = without(text, spans)
        assert (row["n_bytes"] - row["n_removed"], row["n_spans"]) == (
            len(remaining_bytes),
            len(spans),
        )
        assert row["kept_sha256"] == hashlib.sha256(remaining_bytes).hexdigest()
