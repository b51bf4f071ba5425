"""Queries that run each operator on a corpus folder, with the signature ``(spark, folder)``.

The folder contains the Parquet tables ``documents`` (``doc_id``, ``text``, ``lang``, ``source``,
``n_chars``), ``labels`` (``doc_id``, ``quality``, ``toxic``) and ``benchmark`` (``item_id``,
``text``). Each classifier holds out a fixed fold from training so its results can be evaluated.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from roadstead.llm.decontamination import find_contamination
from roadstead.llm.language import LanguageIdentifier
from roadstead.llm.mixing import mix_sources
from roadstead.llm.pseudonyms import pseudonymize
from roadstead.llm.quality import QualityClassifier
from roadstead.llm.quality_rules import judge_quality
from roadstead.llm.repeats import remove_repeats
from roadstead.llm.simhash import near_duplicate_groups
from roadstead.llm.toxicity import TOXICITY_THRESHOLD, ToxicityClassifier

log = logging.getLogger(__name__)

# Spark redacts settings whose name contains "secret" from its logs.
PSEUDONYM_KEY_SETTING = "spark.roadstead.pseudonymSecret"
QUALITY_THRESHOLD = 0.3


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a Parquet table from a corpus folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def get_pseudonym_key(spark: SparkSession) -> str:
    """Return the session's pseudonym key, or warn and fall back to a public key for trial runs."""
    key = spark.conf.get(PSEUDONYM_KEY_SETTING, None)
    if not key:
        log.warning(
            "%s is not set, so anyone can undo these pseudonyms", PSEUDONYM_KEY_SETTING
        )
    return key or "trial run"


def _holdout_filter(n_folds: int, fold: int) -> str:
    return f"(crc32(binary(string(doc_id))) % {n_folds} <=> {fold})"


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language and flag whether the margin is large enough to accept."""
    docs = read_table(spark, folder, "documents")
    held_out = _holdout_filter(3, 1)
    identifier = LanguageIdentifier.fit(docs.filter(f"NOT {held_out}"))
    return identifier.identify(docs).selectExpr(
        "doc_id",
        f"{held_out} AS held_out",
        "best_lang AS lang_pred",
        "score",
        "margin",
        "score > 0 AND lang = best_lang AS accepted",
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity probability, with the supporting words and examples."""
    docs = read_table(spark, folder, "documents")
    held_out = _holdout_filter(4, 2)
    labels = read_table(spark, folder, "labels").filter(f"NOT {held_out}")
    scored = ToxicityClassifier.fit(docs, labels).score(docs)
    return scored.selectExpr(
        "doc_id",
        f"{held_out} AS held_out",
        "score",
        f"int(score >= {TOXICITY_THRESHOLD}D) AS predicted",
        "words",
        "neighbors",
    )


def pseudonymized_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's pseudonymized text and the kinds of PII that were replaced."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    pseudonymized = pseudonymize(docs, get_pseudonym_key(spark), report_in="kinds")
    return pseudonymized.selectExpr(
        "doc_id", "text", "bigint(size(kinds)) AS n_replaced", "kinds"
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Return per-document statistics on long repeated passages, and a hash of the remaining bytes."""
    return remove_repeats(read_table(spark, folder, "documents")).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return the probability that each document is high quality."""
    docs = read_table(spark, folder, "documents")
    held_out = _holdout_filter(5, 0)
    labels = read_table(spark, folder, "labels").filter(f"NOT {held_out}")
    scored = QualityClassifier.fit(docs, labels).score(docs)
    predicted = f"int(score >= {QUALITY_THRESHOLD}D) AS predicted"
    return scored.selectExpr(
        "doc_id", f"{held_out} AS held_out", "score", predicted, "margin"
    )


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Resample the corpus at its original size to rebalance sources, with one row per draw."""
    mixture = mix_sources(read_table(spark, folder, "documents"))
    return mixture.draws.drop("checksum").selectExpr(
        "*", f"{mixture.exponent}D AS exponent"
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    return near_duplicate_groups(read_table(spark, folder, "documents")).selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Check each document against the count-based rules and its language's perplexity bands."""
    return judge_quality(read_table(spark, folder, "documents"))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's overlap with the benchmark and the location of its longest match."""
    docs, benchmark = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(hit_words)) AS n_hit",
        "bigint(size(items)) AS n_items",
        "sha2(array_join(items, ','), 256) AS items_sha256",
        "size(hit_words) > 0 AS contaminated",
        "longest_match",
    )
