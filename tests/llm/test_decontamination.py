"""Test suffix-array benchmark decontamination against a brute-force scan."""

import hashlib
import os
import random

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from roadstead.llm import queries
from roadstead.llm.decontamination import find_contamination, remove_contaminated
from roadstead.llm.word_suffixes import SuffixArray
from roadstead.runtime import materialize_parquet
from tests.builders import column, records
from tests.event_log import measuring_work
from tests.llm import brute_force
from tests.llm.brute_force import plain_words
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, generate_text, table

BENCHMARK_SCHEMA = "item_id long, text string"


@settings(deadline=None)
@given(st.lists(st.sampled_from([0, 1, 1, 1, 1, 2, 2]), max_size=80))
def test_suffixes_are_sorted_up_to_sentinel(word_ids):
    words = [*word_ids, 0]
    suffixes = {
        pos: words[pos : words.index(0, pos)] for pos, word in enumerate(words) if word
    }
    order = SuffixArray.of(np.array(words)).positions
    assert [suffixes[pos] for pos in order] == sorted(suffixes.values())


@pytest.mark.parametrize(("shard_bytes", "block_bytes"), [(10**6, 10**6), (300, 100)])
def test_results_are_independent_of_shard_and_block_size(
    spark, shard_bytes, block_bytes
):
    rng = random.Random(0)

    def make_random_text(num_words):
        return " ".join(rng.choices(["a", "B,", "b", "é", "É", "7-a"], k=num_words))

    items = [
        (item_id, make_random_text(rng.randint(3, 12)))
        for item_id in (2, 10, 10, 11, 30, 31, 100, None)
    ]
    items += [(40, None), (41, "?!"), (42, "ONE"), (43, "tie " * 9)]
    texts = [
        *(make_random_text(num_words) for num_words in range(40)),
        *EDGE_CASE_TEXTS,
    ]
    docs = make_documents(spark, texts)
    benchmark = table(spark, BENCHMARK_SCHEMA, items)
    actual = records(
        find_contamination(docs, benchmark, 5, shard_bytes, block_bytes), "doc_id"
    )

    expected = brute_force.find_contamination_matches(texts, items, 5)
    assert [(row["hit_words"], row["items"]) for row in actual] == expected
    suffixes = {
        (item_id if item_id is None else str(item_id), pos, *item_words[pos:])
        for item_id, item_words in (
            (item_id, plain_words(text)) for item_id, text in items
        )
        for pos in range(len(item_words))
    }
    for row, doc_words in zip(actual, map(plain_words, texts)):
        matches = [
            (
                len(os.path.commonprefix([doc_words[pos : pos + len(suffix)], suffix])),
                pos,
                item_id,
                item_pos,
            )
            for pos in range(len(doc_words))
            for item_id, item_pos, *suffix in suffixes
        ]
        max_length = max((match[0] for match in matches), default=0)
        assert row["n_words"] == len(doc_words)
        assert (row["longest_match"] or {"n_words": 0})["n_words"] == max_length
        assert not max_length or tuple(row["longest_match"].values()) in matches


def test_removes_only_documents_matching_a_full_window(spark):
    item_words = generate_text(1, 30).split()
    texts = [
        " ".join(item_words[:9]),
        " ".join(item_words[9:18]),
        ", ".join(item_words[5:15]).upper(),
        generate_text(2, 99),
    ]
    docs = make_documents(spark, texts)
    benchmark = table(spark, BENCHMARK_SCHEMA, [(1, " ".join(item_words))])
    assert column(remove_contaminated(docs, benchmark), "doc_id", "doc_id") == [0, 1, 3]
    assert remove_contaminated(docs, benchmark.limit(0)).count() == 4


@pytest.mark.usefixtures("as_if_large")
def test_removal_scans_once_and_result_is_independent_of_block_size(spark):
    items = [(item_id, generate_text(item_id, 30)) for item_id in range(3)]
    texts = [
        f"{generate_text(100 + i, 20)} {items[i % 3][1] if i % 2 else ''}"
        for i in range(50)
    ]
    docs = materialize_parquet(make_documents(spark, texts))
    benchmark = table(spark, BENCHMARK_SCHEMA, items)
    clean_df = remove_contaminated(docs, benchmark)
    with measuring_work(spark) as metrics:
        clean_df = materialize_parquet(clean_df)
    assert (sum(metrics.rows_read), sum(metrics.rows_shuffled)) == (len(texts), 0)

    multi_block_df = remove_contaminated(docs, benchmark, block_bytes=1)
    assert column(clean_df, "doc_id", "doc_id") == list(range(0, 50, 2))
    assert records(multi_block_df, "doc_id") == records(clean_df, "doc_id")


def test_benchmark_overlap_query_matches_brute_force(spark, data_dir):
    dataset_dir = data_dir / "sf0.01"
    texts = (
        pq.read_table(dataset_dir / "documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )
    items = [
        tuple(row.values())
        for row in pq.read_table(dataset_dir / "benchmark.parquet").to_pylist()
    ]
    actual = records(queries.benchmark_overlap(spark, str(dataset_dir)), "doc_id")
    assert any(row["contaminated"] for row in actual)
    for row, (hit_words, item_ids) in zip(
        actual, brute_force.find_contamination_matches(texts, items, 10), strict=True
    ):
        assert (row["n_hit"], row["n_items"]) == (len(hit_words), len(item_ids))
        assert row["contaminated"] == bool(hit_words)
        assert (
            row["items_sha256"]
            == hashlib.sha256(",".join(item_ids).encode()).hexdigest()
        )
