"""Test language, toxicity and quality classifiers on held-out documents."""

import numpy as np
import pyarrow.parquet as pq
import pytest
from pytest import approx

from roadstead.frames import with_columns
from roadstead.llm import queries
from roadstead.llm.block_max import BlockMaxIndex
from roadstead.llm.calibration import Calibration
from roadstead.llm.language import LanguageIdentifier
from roadstead.llm.quality import QualityClassifier
from roadstead.llm.sampling import bounded_sample
from roadstead.llm.terms import Vocabulary
from roadstead.llm.toxicity import ToxicityClassifier
from roadstead.operators.joins import BROADCAST_LIMIT_CONF_KEY
from roadstead.runtime import materialize_parquet
from tests.builders import column, records
from tests.event_log import measuring_work
from tests.llm.corpus import DOCUMENT_SCHEMA, make_documents, generate_text, table


def held_out(spark, dataset_dir, query, label_table):
    predictions = query(spark, str(dataset_dir)).toPandas()
    assert predictions.score.between(0, 1).all()
    return predictions[predictions.held_out].merge(
        pq.read_table(dataset_dir / f"{label_table}.parquet").to_pandas()
    )


def test_language_predictions_are_accurate_on_held_out_documents(spark, data_dir):
    holdout = held_out(
        spark, data_dir / "sf0.1", queries.document_languages, "documents"
    )
    is_correct = holdout.lang_pred == holdout.lang
    assert is_correct.mean() > 0.98
    assert holdout.score[is_correct].mean() > holdout.score[~is_correct].mean() + 0.2


@pytest.mark.parametrize(
    ("query", "label"),
    [(queries.toxicity_scores, "toxic"), (queries.quality_scores, "quality")],
)
def test_scores_of_held_out_documents_are_accurate_and_calibrated(
    spark, data_dir, query, label
):
    holdout = held_out(spark, data_dir / "sf0.1", query, "labels")
    is_correct = holdout.predicted == holdout[label]
    assert is_correct.groupby(holdout[label]).mean().min() > 0.85
    assert is_correct.mean() > 0.97
    assert holdout.score.mean() == approx(holdout[label].mean(), abs=0.02)


@pytest.mark.parametrize(
    "query",
    [queries.document_languages, queries.toxicity_scores, queries.quality_scores],
)
def test_predictions_are_independent_of_held_out_labels_and_row_order(
    spark, data_dir, tmp_path, query
):
    dataset_dir = str(data_dir / "sf0.001")
    expected = records(query(spark, dataset_dir), "doc_id")
    is_held_out = (
        f"doc_id IN {tuple(row['doc_id'] for row in expected if row['held_out'])}"
    )
    overrides = {
        "documents": {"lang": f"if({is_held_out}, 'xx', lang)", "source": "'other'"},
        "labels": {
            name: f"if({is_held_out}, 1 - {name}, {name})"
            for name in ("quality", "toxic")
        },
    }
    for name, columns in overrides.items():
        modified_df = with_columns(
            queries.read_table(spark, dataset_dir, name), **columns
        )
        modified_df.repartition(3).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert records(query(spark, str(tmp_path)), "doc_id") == expected


def test_language_identifier_rejects_low_margins_and_breaks_ties_by_frequency(spark):
    other_syllables = "schw ung keit ach zeu pfl"
    rows = [(doc_id, generate_text(doc_id, 200), "zz") for doc_id in range(20)]
    rows += [
        (doc_id, generate_text(doc_id, 200, other_syllables), "aa")
        for doc_id in range(20, 35)
    ]
    identifier = LanguageIdentifier.fit(
        table(spark, DOCUMENT_SCHEMA, [*rows, (99, "qqq", None)])
    )
    texts = [
        generate_text(77, 30).upper(),
        generate_text(78, 30, other_syllables),
        "東京",
        "12 + 3",
        None,
    ]
    actual = records(identifier.identify(make_documents(spark, texts)), "doc_id")
    assert [row["best_lang"] for row in actual] == ["zz", "aa", "zz", "und", "und"]
    assert [row["lang"] for row in actual] == ["zz", "aa", "und", "und", "und"]
    assert [row["score"] for row in actual] == approx([1, 1, 0.5, 0, 0], abs=0.01)


def test_toxicity_classifier_reports_evidence_and_scans_full_text(spark):
    # "grumph" and "snarl" are insults made up for this test.
    texts = [
        generate_text(doc_id, 80) + (" grumph snarl" if doc_id % 4 == 0 else "")
        for doc_id in range(80)
    ]
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(80)] + [
        (1, None),
        (2, 7),
        (None, 1),
    ]
    labels = table(spark, "doc_id long, toxic int", labels)
    model = ToxicityClassifier.fit(make_documents(spark, texts), labels)

    unseen_df = make_documents(
        spark,
        [generate_text(100, 80), generate_text(101, 3000) + " GRUMPH, snarl!", ""],
    )
    clean, toxic, empty = records(model.score(unseen_df), "doc_id")
    assert max(clean["score"], empty["score"]) < 0.05 and toxic["score"] > 0.95
    assert (clean["words"], toxic["words"], empty["neighbors"]) == (
        [],
        ["grumph", "snarl"],
        [],
    )
    assert (toxic["neighbors"][0]["doc_id"], toxic["neighbors"][0]["toxic_share"]) == (
        0,
        1,
    )
    assert column(model.remove_toxic(unseen_df), "doc_id", "doc_id") == [0, 2]


def test_vocabulary_learns_rare_stems_from_inflections_but_not_repetitions(spark):
    # These insults are made up for this test.
    inflected = " ".join(f"grumph{suffix}" for suffix in "a e i o u y".split())
    texts = [
        f"{generate_text(doc_id, 40)} {inflected}{' snarl' * 6}" for doc_id in range(3)
    ]
    texts += [generate_text(doc_id, 40) for doc_id in range(3, 120)]
    train_df = with_columns(make_documents(spark, texts), label="int(doc_id < 20)")
    terms = Vocabulary.select(train_df, max_terms=10).terms
    assert sorted(terms) == [b"grum*", b"grump*", b"grumph*"]


@pytest.mark.parametrize("classifier", [QualityClassifier, ToxicityClassifier])
def test_fit_does_not_shuffle_corpus_when_labels_exceed_broadcast_limit(
    spark, as_if_large, configure, classifier
):
    configure(BROADCAST_LIMIT_CONF_KEY, 8000)
    texts = [
        generate_text(i, 30, "schw ung keit ach") if i % 2 else generate_text(i, 30)
        for i in range(9000)
    ]
    docs = materialize_parquet(make_documents(spark, texts))
    labels = spark.range(1000).selectExpr(
        "id AS doc_id", "id % 2 AS quality", "id % 2 AS toxic"
    )
    with measuring_work(spark) as metrics:
        model = classifier.fit(docs, labels, max_examples=200)
    assert len(texts) not in metrics.rows_shuffled
    predictions = records(model.score(docs.where("doc_id >= 8900")))
    assert all(round(row["score"]) == row["doc_id"] % 2 for row in predictions)


def test_fit_downsamples_majority_language_and_keeps_all_minority_examples(spark):
    other_syllables = "schw ung keit ach zeu pfl"
    rows = [(doc_id, generate_text(doc_id, 100), "zz") for doc_id in range(500)]
    rows += [
        (doc_id, generate_text(doc_id, 100, other_syllables), "aa")
        for doc_id in range(500, 505)
    ]
    identifier = LanguageIdentifier.fit(
        table(spark, DOCUMENT_SCHEMA, rows), max_examples=20
    )
    assert len(identifier.dictionaries["aa"]) == sum(
        len(text) for _, text, _ in rows[500:]
    )
    assert (
        0
        < len(identifier.dictionaries["zz"])
        <= 20 * max(len(text) for _, text, _ in rows)
    )


@pytest.mark.parametrize("block_size", [1, 4, 64])
def test_block_max_index_returns_exact_top_k_with_ties(block_size):
    rng = np.random.default_rng(block_size)
    nonzero_mask = rng.random((999, 30)) < 0.1
    vectors, query_vectors = np.split(
        rng.integers(1, 4, (999, 30)) * nonzero_mask, [900]
    )
    rows, terms = np.nonzero(vectors)
    index = BlockMaxIndex.of(rows, terms, vectors[rows, terms] / 4, 30, block_size)
    for query in query_vectors:
        dot_products = vectors @ query / 4
        expected = [
            row
            for row in np.argsort(-dot_products, kind="stable")[:10]
            if dot_products[row]
        ]
        actual, scores = index.top(np.flatnonzero(query), query[query > 0], 10)
        assert (actual.tolist(), scores.tolist()) == (
            expected,
            dot_products[expected].tolist(),
        )


def test_block_max_index_prunes_blocks_with_low_upper_bounds():
    row_ids = np.arange(6400)
    index = BlockMaxIndex.of(row_ids, 0 * row_ids, 1.0 + row_ids, 1)
    index.posting_weight[:5000] = 1e9
    assert index.top(np.array([0]), np.ones(1), 2)[0].tolist() == [6399, 6398]


def test_calibration_recovers_a_known_curve(spark):
    evidence = np.linspace(-5, 5, 11)
    probabilities = Calibration(2.5, -1).probability(evidence)
    rows = [
        (x, y, 1e6 * (p if y else 1 - p))
        for x, p in zip(evidence, probabilities)
        for y in (0, 1)
    ]
    fitted = Calibration.fit(
        table(spark, "evidence double, label int, weight double", rows)
    )
    assert (fitted.slope, fitted.intercept) == approx((2.5, -1), abs=1e-3)


def test_bounded_sample_caps_each_class_and_keeps_all_rows_of_small_classes(spark):
    df = spark.range(30_000).selectExpr("id", "id < 50 AS rare")
    sample_df = bounded_sample(df, "id", limit=3000, size="3", per="rare")
    class_counts = dict(sample_df.groupBy("rare").count().collect())
    assert class_counts[True] == 50 and 980 < class_counts[False] <= 1000
