"""Test that source mixing reaches the target entropy and fills each source's token quota."""

import math
from collections import Counter

import pytest
from pytest import approx

from roadstead.llm.mixing import mix_sources
from roadstead.operators.joins import BROADCAST_LIMIT_CONF_KEY
from roadstead.runtime import materialize_parquet
from tests.builders import records
from tests.event_log import measuring_work
from tests.llm.corpus import DOCUMENT_SCHEMA, table

SIZES = {"large": 900, "medium": 90, None: 10}
MAX_DOC_LENGTH = 7


@pytest.fixture(scope="module")
def docs(spark):
    sources = [source for source, size in SIZES.items() for _ in range(size)]
    rows = [
        (doc_id, "word " * (3 + doc_id % 5), "en", source)
        for doc_id, source in enumerate(sources)
    ]
    return table(
        spark,
        DOCUMENT_SCHEMA,
        [*rows, (-1, None, "en", "large"), (-2, " ", "en", "blank")],
    )


@pytest.fixture(scope="module")
def mixture(docs):
    return mix_sources(docs, budget=6000, target_entropy=1.0, max_epochs=100)


def test_weights_are_temperature_scaled_to_target_entropy(mixture):
    weights = {row["source"]: row["weight"] for row in records(mixture.sources)}
    scaled_sizes = {source: size**mixture.exponent for source, size in SIZES.items()}
    assert weights == approx(
        {
            source: size / sum(scaled_sizes.values())
            for source, size in scaled_sizes.items()
        }
    )
    assert -sum(weight * math.log2(weight) for weight in weights.values()) == approx(
        1.0
    )


def test_each_source_fills_quota_with_balanced_epochs_and_contiguous_blocks(mixture):
    samples = records(mixture.draws, "position")
    for source in records(mixture.sources):
        source_samples = [
            sample for sample in samples if sample["source"] == source["source"]
        ]
        assert source["quota"] == math.floor(6000 * source["weight"])
        assert (
            0
            <= source["quota"] - sum(sample["n_tokens"] for sample in source_samples)
            < MAX_DOC_LENGTH
        )

        full_epochs = source["quota"] // source["source_tokens"]
        assert set(Counter(sample["doc_id"] for sample in source_samples).values()) <= {
            full_epochs,
            full_epochs + 1,
        }
        assert (
            sum(sample["epoch"] < full_epochs for sample in source_samples)
            == full_epochs * source["n_docs"]
        )
        blocks = [(sample["epoch"], sample["block"]) for sample in source_samples]
        assert sum(a != b for a, b in zip(blocks, blocks[1:])) == len(set(blocks)) - 1
        first_half_tokens = sum(
            sample["n_tokens"] for sample in source_samples if sample["position"] < 0.5
        )
        assert first_half_tokens == approx(source["quota"] / 2, abs=MAX_DOC_LENGTH)


def test_max_epochs_overrides_target_entropy(docs):
    mixture = mix_sources(docs, target_entropy=9, max_epochs=2)
    (smallest_source,) = records(mixture.sources.filter("source IS NULL"))
    assert smallest_source["weight"] * 5000 / smallest_source[
        "source_tokens"
    ] == approx(2)
    assert smallest_source["quota"] == 2 * smallest_source["source_tokens"]


def test_target_below_natural_entropy_samples_each_document_once(docs):
    mixture = mix_sources(docs, target_entropy=0)
    assert mixture.exponent == 1
    assert [row["doc_id"] for row in records(mixture.apply(docs), "doc_id")] == list(
        range(1000)
    )


@pytest.mark.usefixtures("as_if_large")
def test_sampling_depends_on_seed_but_not_partitioning(docs, mixture):
    def collect_samples(mixture):
        return sorted(mixture.draws.select("doc_id", "epoch", "position").collect())

    assert collect_samples(
        mix_sources(docs.repartition(5), 6000, 1.0, 100)
    ) == collect_samples(mixture)
    assert collect_samples(
        mix_sources(docs, 6000, 1.0, 100, seed=1)
    ) != collect_samples(mixture)


@pytest.mark.parametrize("broadcast_limit", [-1, 1000])
def test_apply_returns_sampled_documents_in_order(
    docs, mixture, configure, broadcast_limit
):
    configure(BROADCAST_LIMIT_CONF_KEY, broadcast_limit)
    rows = records(mixture.apply(docs), "position")
    samples = records(mixture.draws, "position")
    for source, size in SIZES.items():
        actual, expected = (
            [record for record in dataset if record["source"] == source]
            for dataset in (rows, samples)
        )
        for row, sample in zip(actual, expected, strict=True):
            assert (row["doc_id"], row["epoch"]) == (sample["doc_id"], sample["epoch"])
            assert row["position"] == approx(
                sample["position"], abs=2 / math.sqrt(size)
            )
    assert 0 <= rows[0]["position"] and rows[-1]["position"] <= 1


def test_apply_does_not_shuffle_documents_when_samples_exceed_broadcast_limit(
    spark, docs, mixture, as_if_large, configure
):
    configure(BROADCAST_LIMIT_CONF_KEY, 1000)
    mixed_df = mixture.apply(materialize_parquet(docs))
    with measuring_work(spark) as metrics:
        materialize_parquet(mixed_df)
    assert (sum(metrics.rows_shuffled), metrics.rows_read.count(docs.count())) == (0, 1)


def test_token_count_column_may_share_a_name_with_an_output_column(docs):
    input_df = docs.selectExpr(
        "*", "pmod(doc_id, 3) AS position", "'mine' AS epoch", "1 AS whole"
    )
    mixture = mix_sources(input_df, tokens="position")
    actual, expected = (
        sorted(df.select("doc_id", "epoch").collect())
        for df in (mixture.apply(input_df), mixture.draws)
    )
    assert actual == expected and all(doc_id % 3 for doc_id, _ in actual)
