"""Near-duplicate document detection using SimHash."""

from __future__ import annotations

from itertools import islice, repeat

import numpy as np
from pyspark.sql import Column, DataFrame
from xxhash import xxh64_digest

from roadstead.frames import with_columns, summarize
from roadstead.llm.components import connected_components
from roadstead.llm.documents import CHECKSUM, JOIN_KEYS, join_results
from roadstead.llm.hamming import link_fingerprints
from roadstead.llm.tasks import Columns, apply_text_udf
from roadstead.llm.texts import TextBatch
from roadstead.runtime import materialize, get_shuffle_partitions

SHINGLE_WORDS = 4
MAX_HAMMING_DISTANCE = 4
SEED = 42

# Small enough that a batch's per-bit counts fit in uint16.
_SHINGLE_BATCH_SIZE = 50_000


def simhash(text: str = "text", shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a 64-bit fingerprint of the bits set in more than half of a text's shingle hashes.

    Words are split on ASCII whitespace, with A-Z lowercased. Shingles are joined with spaces and
    hashed with XXH64; duplicate shingles count each time. Text with fewer than ``shingle_words``
    words forms a single shingle, and text with no words has fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")

    def fingerprint_text(content: bytes) -> bytes:
        words = content.lower().split()
        shingles = zip(
            *(words[offset:] for offset in range(min(shingle_words, len(words))))
        )
        hashes = map(xxh64_digest, map(b" ".join, shingles), repeat(SEED))
        bit_counts, n_shingles = np.zeros(64, np.int64), 0
        while digests := b"".join(islice(hashes, _SHINGLE_BATCH_SIZE)):
            bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, 64)
            bit_counts = bit_counts + bits.sum(axis=0, dtype=np.uint16)
            n_shingles = n_shingles + len(bits)
        return np.packbits(2 * bit_counts > n_shingles).tobytes()

    def fingerprint_batch(texts: TextBatch) -> Columns:
        return {
            "bits": np.frombuffer(b"".join(map(fingerprint_text, texts)), ">i8").astype(
                np.int64
            )
        }

    return apply_text_udf(fingerprint_batch, "bits long", text)["bits"]


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``checksum``, ``fingerprint`` and ``component_id`` for each row.

    Fingerprints within Hamming distance ``max_distance`` are linked, with no false negatives. The
    component ID is the smallest ``doc_id`` in the connected component. Null and blank texts have
    fingerprint 0 and are linked like any other. Fingerprints are deduplicated before the search.
    """
    hashed = with_columns(
        docs.select("doc_id", "text"), fingerprint=simhash("text", shingle_words)
    )
    hashed = materialize(
        hashed.selectExpr("doc_id", f"{CHECKSUM} AS checksum", "fingerprint")
    )
    fingerprints = summarize(hashed, ["fingerprint"], first_id="min(doc_id)")
    # These rows are small but fan out in the next step, so their partitions must not be coalesced.
    fingerprints = materialize(
        fingerprints.repartition(get_shuffle_partitions(docs.sparkSession))
    )

    roots = connected_components(link_fingerprints(fingerprints, max_distance))
    with_roots = fingerprints.join(
        roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    with_roots = with_columns(with_roots, root="coalesce(root, fingerprint)")
    component_ids = materialize(
        summarize(with_roots, ["root"], component_id="min(first_id)")
    )
    with_components = hashed.join(with_roots.join(component_ids, "root"), "fingerprint")
    return with_components.select(*JOIN_KEYS, "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Keep one unchanged copy of the row with the smallest ``doc_id`` per near-duplicate group."""
    groups = near_duplicate_groups(docs, shingle_words, max_distance)
    keep_flags = summarize(
        groups, JOIN_KEYS, stays="max(doc_id <=> component_id)", n_rows="count(*)"
    )
    affected = materialize(keep_flags.filter("NOT stays OR n_rows > 1"))
    exact_duplicates = join_results(
        docs, affected.filter("stays").select(*JOIN_KEYS), "semi"
    )
    unaffected = join_results(docs, affected.select(*JOIN_KEYS), "anti")
    return unaffected.union(exact_duplicates.dropDuplicates(["doc_id", "text"]))
