"""Build a training mix from raw documents: filter, deduplicate, decontaminate, pseudonymize, mix.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py CORPUS_FOLDER OUTPUT

Each stage takes the previous stage's output and the corpus directory, which holds the labels and
benchmark tables. Extra columns pass through, and empty input gives empty output. Null and empty
texts count as non-toxic, uncontaminated and near-duplicates of each other. The one that survives
deduplication has no tokens, so it is never sampled.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from roadstead.frames import with_columns
from roadstead.llm.decontamination import remove_contaminated
from roadstead.llm.mixing import mix_sources
from roadstead.llm.pseudonyms import pseudonymize
from roadstead.llm.queries import get_pseudonym_key, read_table
from roadstead.llm.simhash import drop_near_duplicates
from roadstead.llm.toxicity import ToxicityClassifier
from roadstead.runtime import materialize_parquet, start_session


def without_toxic(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Drop toxic documents using a nearest-neighbor classifier fit on the labeled examples."""
    corpus, labels = (
        read_table(spark, corpus_dir, name) for name in ("documents", "labels")
    )
    return ToxicityClassifier.fit(corpus, labels).remove_toxic(docs)


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, corpus_dir: str
) -> DataFrame:
    """Drop exact and near-duplicates, keeping the row with the smallest id in each group."""
    return drop_near_duplicates(docs)


def without_benchmark_quotes(
    spark: SparkSession, docs: DataFrame, corpus_dir: str
) -> DataFrame:
    """Drop documents that share ten consecutive words with a benchmark item."""
    return remove_contaminated(docs, read_table(spark, corpus_dir, "benchmark"))


def with_pseudonyms(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Pseudonymize PII, adjusting ``n_chars`` when a replaced month name changes the length."""
    length_expr = "coalesce(octet_length(text), 0)"
    pseudonymized_df = pseudonymize(
        with_columns(docs, n_chars=f"n_chars - {length_expr}"), get_pseudonym_key(spark)
    )
    return with_columns(pseudonymized_df, n_chars=f"n_chars + {length_expr}")


def mixed_by_source(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Rebalance sources, returning one row per sampled copy with its ``epoch`` and ``position``."""
    return mix_sources(docs).apply(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("near_duplicates", without_near_duplicates),
    ("decontamination", without_benchmark_quotes),
    ("pii", with_pseudonyms),
    ("mixing", mixed_by_source),
]


def run(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Run all stages on the corpus, materializing each result as Parquet on shared storage."""
    docs = read_table(spark, corpus_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_parquet(stage(spark, docs, corpus_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "folder", help="holds the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new folder for the mix, as Parquet")
    args = parser.parse_args()
    run(start_session("corpus pipeline"), args.folder).write.parquet(args.output)


if __name__ == "__main__":
    main()
