"""Test that operators handle nulls, very long texts, duplicates, column name conflicts and empty input."""

from collections import Counter

import pytest

from roadstead.llm.decontamination import find_contamination
from roadstead.llm.language import LanguageIdentifier
from roadstead.llm.mixing import mix_sources
from roadstead.llm.pseudonyms import pseudonymize
from roadstead.llm.quality import QualityClassifier
from roadstead.llm.quality_rules import judge_quality
from roadstead.llm.repeats import remove_repeats
from roadstead.llm.simhash import near_duplicate_groups
from roadstead.llm.toxicity import ToxicityClassifier
from roadstead.runtime import materialize_parquet
from tests.builders import records
from tests.llm import brute_force
from tests.llm.corpus import make_edge_case_documents, make_edge_case_rows


def make_labels(docs):
    label_expr = "int(nullif(doc_id % 3, 2))"
    return docs.selectExpr(
        "doc_id", f"{label_expr} AS toxic", f"{label_expr} AS quality", "label"
    )


def make_model_transforms(select_labeled):
    return {
        "language": lambda docs: LanguageIdentifier.fit(select_labeled(docs)).identify(
            docs
        ),
        "toxicity": lambda docs: ToxicityClassifier.fit(
            docs, make_labels(select_labeled(docs))
        ).score(docs),
        "quality": lambda docs: QualityClassifier.fit(
            docs, make_labels(select_labeled(docs))
        ).score(docs),
    }


UNTRAINED_TRANSFORMS = make_model_transforms(lambda docs: docs.filter("doc_id < 0"))
ROW_PRESERVING_TRANSFORMS = {
    **make_model_transforms(lambda docs: docs),
    "pseudonyms": lambda docs: pseudonymize(docs, "made-up key"),
    "repeats": remove_repeats,
    "simhash": near_duplicate_groups,
    "rules": judge_quality,
}
OTHER_TRANSFORMS = {
    "benchmark": lambda docs: find_contamination(
        docs,
        docs.filter("n_chars < 99").selectExpr("doc_id AS item_id", "text", "block"),
    ),
    "mixing": lambda docs: mix_sources(docs, target_entropy=0).apply(docs),
}


@pytest.fixture(scope="module")
def docs(spark):
    return materialize_parquet(make_edge_case_documents(spark))


def count_doc_ids(rows):
    return Counter(row["doc_id"] for row in rows)


@pytest.mark.parametrize("name", ROW_PRESERVING_TRANSFORMS)
def test_returns_one_result_per_edge_case_row(docs, name):
    actual = records(ROW_PRESERVING_TRANSFORMS[name](docs))
    assert count_doc_ids(actual) == Counter(row[0] for row in make_edge_case_rows())
    if name in UNTRAINED_TRANSFORMS:
        assert all(0 <= row["score"] <= 1 for row in actual)
    if name == "repeats":
        expected = brute_force.find_repeated_spans(
            [row[1] for row in make_edge_case_rows()], 400
        )
        spans = [[tuple(span.values()) for span in row["spans"]] for row in actual]
        assert sorted(spans) == sorted(expected)


def test_contamination_check_deduplicates_rows(docs):
    assert count_doc_ids(records(OTHER_TRANSFORMS["benchmark"](docs))) == Counter(
        row[0] for row in set(make_edge_case_rows())
    )


def test_mixing_samples_all_non_blank_rows_and_preserves_columns(docs):
    actual = records(OTHER_TRANSFORMS["mixing"](docs))
    assert count_doc_ids(actual) == Counter(row[0] for row in make_edge_case_rows()[3:])
    assert {row["weight"] for row in actual} == {"mine"}


@pytest.mark.parametrize("name", UNTRAINED_TRANSFORMS)
def test_scores_are_constant_without_labels(docs, name):
    assert len({row["score"] for row in records(UNTRAINED_TRANSFORMS[name](docs))}) == 1


@pytest.mark.parametrize("name", ROW_PRESERVING_TRANSFORMS | OTHER_TRANSFORMS)
def test_empty_input_returns_empty_result(docs, name):
    assert (
        records(
            (ROW_PRESERVING_TRANSFORMS | OTHER_TRANSFORMS)[name](
                materialize_parquet(docs.limit(0))
            )
        )
        == []
    )
