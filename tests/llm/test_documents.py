"""Test that ``join_results`` is consistent across broadcast limits and avoids shuffling unmatched documents."""

import pytest

from roadstead.llm.documents import CHECKSUM, join_results
from roadstead.operators.joins import BROADCAST_LIMIT_CONF_KEY
from roadstead.runtime import materialize_parquet
from tests.event_log import measuring_work
from tests.llm.corpus import table

EDGE_CASE_IDS = [None, -1, -64, 2**63 - 1, -(2**63), 5 << 33]


@pytest.mark.parametrize("how", ["inner", "semi", "left", "anti"])
def test_join_output_is_independent_of_broadcast_limit(
    spark, as_if_large, configure, how
):
    doc_ids = [*EDGE_CASE_IDS, *range(200)]
    rows = [
        (doc_id, text, "mine") for doc_id in doc_ids for text in (None, "a", "a", "b")
    ]
    docs = table(spark, "doc_id long, text string, note string", rows)
    results_df = docs.filter(
        "coalesce(doc_id % 5 != 1 AND doc_id != 0, true) AND NOT text <=> 'b'"
    )
    results_df = results_df.selectExpr(
        "doc_id", f"{CHECKSUM} AS checksum", "7 AS note"
    ).distinct()

    def has_match(doc_id, text):
        return (
            text != "b"
            and doc_id != 0
            and (doc_id is None or doc_id < 0 or doc_id % 5 != 1)
        )

    expected = {
        "inner": [
            (doc_id, text, 7) for doc_id, text, _ in rows if has_match(doc_id, text)
        ],
        "semi": [(doc_id, text) for doc_id, text, _ in rows if has_match(doc_id, text)],
        "left": [
            (doc_id, text, 7 if has_match(doc_id, text) else None)
            for doc_id, text, _ in rows
        ],
        "anti": [
            (doc_id, text) for doc_id, text, _ in rows if not has_match(doc_id, text)
        ],
    }[how]
    # The limits cover no broadcast, a dense bitmap, a sparse bitmap and a full broadcast of the results.
    for limit in (-1, 200, 4000, 10**6):
        configure(BROADCAST_LIMIT_CONF_KEY, limit)
        actual = map(tuple, join_results(docs, results_df, how).collect())
        assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_join_avoids_shuffling_unmatched_documents(spark, as_if_large, configure):
    configure(BROADCAST_LIMIT_CONF_KEY, 16_000)
    docs = materialize_parquet(
        spark.range(10_000).selectExpr("id AS doc_id", "hex(id) AS text")
    )
    results_df = docs.filter("doc_id % 10 = 0").selectExpr(
        "doc_id", f"{CHECKSUM} checksum", "1 note"
    )
    with measuring_work(spark) as metrics:
        notes = [
            row["note"] for row in join_results(docs, results_df, "left").collect()
        ]
    assert (notes.count(1), notes.count(None)) == (1000, 9000)
    assert 1000 <= max(metrics.rows_shuffled) < 1500
