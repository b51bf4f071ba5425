"""Test SimHash near-duplicate detection with Hamming ball hashing against an all-pairs comparison."""

import random

import pyarrow.parquet as pq
import pytest

from roadstead.llm import queries
from roadstead.llm.components import EDGE_SCHEMA, connected_components
from roadstead.llm.hamming import link_fingerprints
from roadstead.llm.simhash import drop_near_duplicates, simhash
from tests.builders import column, records
from tests.llm import brute_force
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    table,
)


def hamming_distance(a, b):
    return ((a ^ b) % 2**64).bit_count()


def test_fingerprints_match_brute_force_on_edge_case_texts(spark):
    texts = [*EDGE_CASE_TEXTS, "a b c", "A  B\tC d e", generate_text(1, 51_000)]
    fingerprints_df = make_documents(spark, texts).select(
        "doc_id", simhash().alias("bits")
    )
    actual = [
        fingerprint % 2**64 for fingerprint in column(fingerprints_df, "bits", "doc_id")
    ]
    assert actual == list(map(brute_force.simhash, texts))
    assert actual[:3] == [0, 0, 0]


@pytest.mark.parametrize(
    ("radius", "bucket"), [(1, 10**6), (3, 10**6), (4, 10**6), (4, 100)]
)
def test_fingerprint_components_match_brute_force_across_bucket_sizes(
    spark, radius, bucket
):
    rng, values = random.Random(radius), {0, 2**64 - 1}
    for num_flips in [*range(1, 7)] * 10:
        base_value = rng.getrandbits(64)
        values |= {
            base_value,
            base_value ^ sum(1 << bit for bit in rng.sample(range(64), num_flips)),
        }
    values |= {sum(1 << bit for bit in rng.sample(range(64), 4)) for _ in range(100)}
    signed_values = [value - 2**63 for value in values]

    fingerprints_df = table(spark, "fingerprint long", zip(signed_values))
    edges = {
        frozenset(edge)
        for edge in link_fingerprints(fingerprints_df, radius, bucket).collect()
    }
    expected = brute_force.find_connected_components(
        signed_values, lambda a, b: hamming_distance(a, b) <= radius
    )
    assert (
        brute_force.find_connected_components(
            signed_values, lambda *pair: frozenset(pair) in edges
        )
        == expected
    )


def test_edges_are_independent_of_row_order(spark):
    rng = random.Random(0)
    fingerprints = sorted(
        {sum(1 << bit for bit in rng.sample(range(50, 62), 3)) for _ in range(60)}
    )
    ascending_result, descending_result = (
        sorted(
            link_fingerprints(
                table(spark, "fingerprint long", zip(values)), 4
            ).collect()
        )
        for values in (fingerprints, fingerprints[::-1])
    )
    assert ascending_result == descending_result


@pytest.mark.usefixtures("as_if_large")
def test_component_root_is_min_node_in_chain_and_star_graphs(spark):
    chain = random.Random(0).sample(range(-60, 60), 120)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(100, 400)),
        (7000, 7000),
    ]
    roots = dict(connected_components(table(spark, EDGE_SCHEMA, edges)).collect())
    star_roots = dict.fromkeys([*range(101, 400), 999], 100)
    assert roots == dict.fromkeys(range(-59, 60), -60) | star_roots


def test_deduplication_keeps_one_row_with_min_id_per_group(spark):
    long_text = generate_text(1, 3000)
    other_text = generate_text(2, 50)
    rows = [
        (9, long_text),
        (4, long_text + " more"),
        (6, long_text.upper()),
        (7, other_text),
        (7, other_text),
        (8, ""),
    ]
    deduplicated_df = drop_near_duplicates(
        table(spark, DOCUMENT_SCHEMA, [*rows, (3, None)])
    )
    assert column(deduplicated_df, "doc_id", "doc_id") == [3, 4, 7]


def test_near_duplicates_query_matches_brute_force(spark, data_dir):
    dataset_dir = data_dir / "sf0.01"
    docs = (
        pq.read_table(dataset_dir / "documents.parquet").sort_by("doc_id").to_pylist()
    )
    fingerprints = {doc["doc_id"]: brute_force.simhash(doc["text"]) for doc in docs}
    components = brute_force.find_connected_components(
        fingerprints,
        lambda a, b: hamming_distance(fingerprints[a], fingerprints[b]) <= 4,
    )
    assert len(set(components.values())) < len(set(fingerprints.values()))
    assert records(queries.near_duplicates(spark, str(dataset_dir)), "doc_id") == [
        {
            "doc_id": doc_id,
            "fingerprint": f"{fingerprints[doc_id]:016x}",
            "component_id": components[doc_id],
        }
        for doc_id in fingerprints
    ]
