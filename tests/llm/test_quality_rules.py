"""Test text counts and perplexity against reference implementations, and threshold-based quality filtering."""

import random

import pyarrow.parquet as pq
from pytest import approx

from roadstead.llm import queries
from roadstead.llm.kneser_ney import KneserNey
from roadstead.llm.quality_rules import (
    COUNT_COLUMNS,
    judge_quality,
    compute_text_counts,
)
from tests.builders import column, records
from tests.llm import brute_force
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    table,
)


def extract_counts(rows):
    return [{name: row[name] for name in COUNT_COLUMNS} for row in rows]


def test_counts_match_brute_force_on_edge_case_and_repetitive_texts(spark):
    rng, phrase = random.Random(0), "a b c d e f g h"
    texts = [
        *EDGE_CASE_TEXTS,
        phrase,
        phrase,
        f"{phrase} <x> {phrase}",
        "a " * 8,
        "a " * 9,
    ]
    texts += [
        "".join(rng.choices(["a ", "b\n"], k=num_words))
        for num_words in range(0, 90, 3)
    ]
    actual = records(compute_text_counts(make_documents(spark, texts)), "doc_id")
    assert extract_counts(actual) == list(map(brute_force.text_counts, texts))


def test_cross_entropy_matches_brute_force_across_shard_sizes(spark):
    train_texts = {
        "en": [generate_text(seed, 40) for seed in range(12)],
        None: ["héhé", "", None, "hé ho"],
    }
    rows = [(text, lang) for lang, texts in train_texts.items() for text in texts]
    train_df = table(
        spark, DOCUMENT_SCHEMA, ((doc_id, *row) for doc_id, row in enumerate(rows))
    )
    rows += [
        (text, lang)
        for lang in train_texts
        for text in (generate_text(99, 30), "Ünseen 123")
    ]
    eval_df = table(
        spark,
        DOCUMENT_SCHEMA,
        ((doc_id, *row) for doc_id, row in enumerate([*rows, ("x", "new")])),
    )

    reference_models = {
        lang: brute_force.KneserNey(texts, order=4)
        for lang, texts in train_texts.items()
    }
    symbols = [*range(0xFE), 0xFF]
    assert sum(
        reference_models["en"].chance((*b"tak", symbol)) for symbol in symbols
    ) == approx(1)

    model = KneserNey.fit(train_df, order=4)
    expected = [reference_models[lang].nats_per_byte(text) for text, lang in rows]
    assert len(list(model.shards(400))) > 2
    for shard_entries in (10**6, 400):
        actual = column(
            model.cross_entropy(eval_df, shard_entries), "nats_per_byte", "doc_id"
        )
        assert actual == approx(expected, rel=1e-5)


def test_perplexity_thresholds_are_computed_per_language(spark):
    rng = random.Random(0)
    diverse_syllables = " ".join(a + b for a in "bcdfghklmnprst" for b in "aeiou")
    # Synthetic texts built to have high perplexity (gibberish) and low perplexity (monotonous).
    gibberish_text = " ".join(
        "".join(rng.choices("abcdefghijklmnop0123#", k=6)) for _ in range(200)
    )
    monotonous_text = " ".join(rng.choices("ta ko mi ru sen bal".split(), k=200))
    rows = [
        (gibberish_text, "en"),
        (monotonous_text, "en"),
        ("too short", "en"),
        ("ta ko " * 50, "en"),
    ]
    rows += [(generate_text(seed, 200), "en") for seed in range(60)]
    rows += [(generate_text(seed, 200, diverse_syllables), None) for seed in range(60)]
    docs = table(
        spark, DOCUMENT_SCHEMA, ((doc_id, *row) for doc_id, row in enumerate(rows))
    )
    reasons = column(judge_quality(docs), "reason", "doc_id")
    assert reasons[:4] == [
        "high_perplexity",
        "low_perplexity",
        "too_short",
        "repetitive",
    ]
    assert set(reasons[4:]) == {None}


def test_quality_query_keeps_most_high_quality_and_rejects_most_low_quality_documents(
    spark, data_dir
):
    dataset_dir = data_dir / "sf0.01"
    texts = (
        pq.read_table(dataset_dir / "documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )
    actual = records(queries.quality_verdicts(spark, str(dataset_dir)), "doc_id")
    assert extract_counts(actual) == list(map(brute_force.text_counts, texts))
    for row in actual:
        failed = (
            row["n_words"] < 20 or 100 * row["n_repeat_words"] > 30 * row["n_words"]
        )
        assert row["base_failed"] == failed and not (failed and row["kept"])

    labels = pq.read_table(dataset_dir / "labels.parquet").to_pandas()
    is_kept = labels.doc_id.map({row["doc_id"]: row["kept"] for row in actual})
    assert is_kept[labels.quality == 1].mean() > 0.9
    assert is_kept[labels.quality == 0].mean() < 0.3
