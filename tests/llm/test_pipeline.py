"""Test that each corpus pipeline stage detects its injected cases without false positives."""

import pytest

import corpus_pipeline
from roadstead.frames import with_columns
from roadstead.runtime import materialize_parquet
from tests.builders import records
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    DOCUMENT_SCHEMA,
    make_edge_case_documents,
    generate_text,
    table,
)

CLEAN_IDS = range(120)
LABELED_TOXIC_IDS = range(200, 230)
TOXIC, COPY, NEAR_COPY, QUOTING, PERSONAL = range(300, 305)
# The insults and the email address are made up for this test.
INSULTS = " grumph snarl"
ADDRESS = "jo.doe@example.com"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    benchmark_text = generate_text(999, 25)
    texts = {
        doc_id: generate_text(doc_id, 3000 if doc_id == 1 else 80)
        for doc_id in CLEAN_IDS
    }
    texts |= {
        doc_id: generate_text(doc_id, 80) + INSULTS
        for doc_id in (*LABELED_TOXIC_IDS, TOXIC)
    }
    texts |= {COPY: texts[0], NEAR_COPY: texts[1] + " more"}
    texts |= {
        QUOTING: f"{generate_text(500, 40)} {benchmark_text}",
        PERSONAL: f"{generate_text(501, 40)} {ADDRESS}",
    }
    rows = [
        (doc_id, text, "en", "big" if doc_id < 100 else None, len(text))
        for doc_id, text in texts.items()
    ]
    labels = [
        (doc_id, int(doc_id in LABELED_TOXIC_IDS))
        for doc_id in (*CLEAN_IDS[::2], *LABELED_TOXIC_IDS)
    ]

    dataset_dir = tmp_path_factory.mktemp("corpus")
    tables = {
        "documents": with_columns(
            table(spark, DOCUMENT_SCHEMA, rows),
            **dict.fromkeys(CONFLICTING_COLUMNS, "'mine'"),
        ),
        "labels": table(spark, "doc_id long, toxic int", labels),
        "benchmark": table(spark, "item_id long, text string", [(1, benchmark_text)]),
    }
    for name, df in tables.items():
        df.write.parquet(str(dataset_dir / f"{name}.parquet"))
    return str(dataset_dir)


def run_pipeline_stages(spark, docs, dataset_dir):
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        input_dtypes = docs.dtypes
        docs = materialize_parquet(stage(spark, docs, dataset_dir))
        assert docs.dtypes[: len(input_dtypes)] == input_dtypes
        results[name] = records(docs)
    return results


def test_pipeline_detects_injected_cases_and_preserves_clean_documents(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    results = run_pipeline_stages(spark, docs, folder)
    ids_by_stage = {
        name: sorted(row["doc_id"] for row in rows) for name, rows in results.items()
    }
    assert ids_by_stage["toxicity"] == [*CLEAN_IDS, COPY, NEAR_COPY, QUOTING, PERSONAL]
    assert ids_by_stage["near_duplicates"] == [*CLEAN_IDS, QUOTING, PERSONAL]
    assert (
        ids_by_stage["decontamination"] == ids_by_stage["pii"] == [*CLEAN_IDS, PERSONAL]
    )

    original_rows = records(docs)
    (changed_row,) = [row for row in results["pii"] if row not in original_rows]
    assert changed_row["doc_id"] == PERSONAL and ADDRESS not in changed_row["text"]
    assert changed_row["n_chars"] == len(changed_row["text"])
    assert ids_by_stage["mixing"].count(PERSONAL) > 1 and not set(CLEAN_IDS) <= set(
        ids_by_stage["mixing"]
    )

    pipeline_output = records(corpus_pipeline.run(spark, folder), "doc_id", "epoch")
    assert pipeline_output == sorted(
        results["mixing"], key=lambda row: (row["doc_id"], row["epoch"])
    )


def test_all_stages_handle_edge_case_rows(spark, folder):
    results = run_pipeline_stages(
        spark, materialize_parquet(make_edge_case_documents(spark)), folder
    )
    # Deduplication drops two of the three null or blank texts, plus the duplicate row.
    assert [len(rows) for rows in results.values()][:4] == [20, 17, 17, 17]
    assert results["mixing"]


def test_empty_input_returns_empty_result(spark, folder):
    empty_df = materialize_parquet(table(spark, DOCUMENT_SCHEMA, []))
    assert not any(run_pipeline_stages(spark, empty_df, folder).values())
