"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from roadstead.frames import with_columns, create_small_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "score verdict label checksum bucket fingerprint root key value spans content kept counts "
    "origin block size weight no part overlap items rule host path features digit state"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "one",
    "12 345 !?",
    "Nul\0inside and\u00a0no-break\u2003spaces\u0085too\x1c",
    "ÉCOLE École école İstanbul 東京 🙂🙂",
    "line\nline\r\nline\n \n \nline",
    "x" * 3000,
    "tie " * 700,
]


def generate_text(
    seed: int, num_words: int, syllables: str = "ta ko mi ru sen bal do fi gu vex"
) -> str:
    """Generate a text of random words with one to four syllables each."""
    rng = random.Random(seed)
    syllable_list = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def table(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a multi-partition DataFrame, filling missing trailing columns with null."""
    parsed_schema = StructType.fromDDL(schema)
    return create_small_df(
        spark, (dict(zip(parsed_schema.names, row)) for row in rows), parsed_schema
    ).coalesce(3)


def make_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame from the texts, with sequential IDs starting at 0."""
    rows = (
        (doc_id, text, "en", f"s{doc_id % 3}", len(text or ""))
        for doc_id, text in enumerate(texts)
    )
    return table(spark, DOCUMENT_SCHEMA, rows)


def make_edge_case_rows() -> list[tuple]:
    """Build rows with edge-case and very long texts, nulls in every column, a duplicate row and a duplicate ID."""
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 200_000),
        *(generate_text(seed, 120) for seed in range(2, 8)),
    ]
    rows = [
        (doc_id, text, "en", f"s{doc_id % 2}", len(text or ""))
        for doc_id, text in enumerate(texts)
    ]
    return [
        *rows,
        rows[-1],
        (rows[-2][0], generate_text(20, 90), None, None, None),
        (None, generate_text(21, 90), "fr", "", 0),
    ]


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    """Create a DataFrame from ``make_edge_case_rows``, adding columns with conflicting names."""
    return with_columns(
        table(spark, DOCUMENT_SCHEMA, make_edge_case_rows()),
        **dict.fromkeys(CONFLICTING_COLUMNS, "'mine'"),
    )
