"""Link 64-bit fingerprints within a small Hamming distance using a meet-in-the-middle search.

Two fingerprints are within a radius if and only if some variant is within half that radius of both.
Each fingerprint therefore emits all variants in that smaller Hamming ball, grouped by value.

A ball has thousands of variants. Those with the same bit prefix go to the same bucket, so they are
shuffled as one row and expanded inside the task. An oversized bucket is split on a longer prefix,
down to single variants. The number of fingerprints sharing a single variant is bounded by the size
of a ball.
"""

from __future__ import annotations

from functools import cache, partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from roadstead.frames import with_columns, union_by_name, summarize
from roadstead.llm.arrays import distinct, run_start_mask
from roadstead.llm.components import EDGE_SCHEMA, spanning_stars
from roadstead.llm.tasks import Columns, map_buckets
from roadstead.operators.joins import LookupTable

MAX_RADIUS = 6
MAX_BUCKET_VARIANTS = 1_000_000

# Number of trailing bits excluded from the bucket key at each level.
_UNMASKED_BITS = (52, 40, 28, 14, 0)
_VARIANT_BATCH_SIZE = 50_000


@cache
def ball(bits: int, radius: int) -> np.ndarray:
    """Return all ``bits``-bit integers with at most ``radius`` bits set."""
    bit_combinations = (
        positions
        for count in range(radius + 1)
        for positions in combinations(range(bits), count)
    )
    return np.array(
        [
            sum(1 << position for position in positions)
            for positions in bit_combinations
        ],
        np.uint64,
    )


def link_fingerprints(
    fingerprints: DataFrame, radius: int, max_bucket_variants: int = MAX_BUCKET_VARIANTS
) -> DataFrame:
    """Return edges that connect any two distinct ``fingerprint`` values within ``radius`` bits.

    Pairs may be connected transitively, so the edge count scales with fingerprints rather than
    pairs. ``max_bucket_variants`` bounds task memory and does not affect connectivity.
    """
    if not 0 <= radius <= MAX_RADIUS:
        raise ValueError(f"the radius must be from 0 to {MAX_RADIUS} bits")
    half = (radius + 1) // 2
    remaining_flips = f"{half} - bit_count(flipped)"
    pending_df = fingerprints.selectExpr("fingerprint", "0L AS flipped")
    edge_dfs, prev_open_bits = [], 64
    for open_bits in _UNMASKED_BITS:
        balls = (ball(prev_open_bits - open_bits, flips) for flips in range(half + 1))
        mask_arrays = ", ".join(
            f"array({', '.join(f'{mask}L' for mask in masks)})" for masks in balls
        )
        probes = pending_df.selectExpr(
            "*", f"explode(array({mask_arrays})[{remaining_flips}]) AS more"
        )
        probes = with_columns(
            probes, flipped=f"flipped | shiftleft(more, {open_bits})"
        ).drop("more")
        probes = with_columns(
            probes, bucket=f"shiftrightunsigned(fingerprint ^ flipped, {open_bits})"
        )

        ball_sizes = ", ".join(
            str(len(ball(open_bits, flips))) for flips in range(half + 1)
        )
        bucket_sizes_df = summarize(
            probes, ["bucket"], variants=f"sum(array({ball_sizes})[{remaining_flips}])"
        )
        is_oversized = f"variants > {max_bucket_variants}"
        oversized_buckets = (
            LookupTable.of(bucket_sizes_df.filter(is_oversized).select("bucket"))
            if open_bits
            else None
        )
        ready_df = (
            oversized_buckets.attach_to(probes, ["bucket"], "anti")
            if oversized_buckets
            else probes
        )
        edge_dfs.append(
            map_buckets(
                ready_df.select("bucket", "fingerprint"),
                partial(_match_candidates, open_bits=open_bits, radius=radius),
                EDGE_SCHEMA,
                size_of=partial(_count_variants, open_bits=open_bits, half=half),
                portion_size=_VARIANT_BATCH_SIZE,
            )
        )
        if not oversized_buckets or not oversized_buckets.size_in_bytes:
            break
        pending_df = oversized_buckets.attach_to(probes, ["bucket"], "semi").drop(
            "bucket"
        )
        prev_open_bits = open_bits
    return union_by_name(edge_dfs)


def _unpack_probes(
    probes: pa.RecordBatch, open_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the fingerprints and masks of the prefix bits flipped to reach their buckets."""
    bucket, fingerprints = (
        column.to_numpy().view(np.uint64) for column in probes.columns
    )
    return fingerprints, (bucket ^ (fingerprints >> open_bits)) << open_bits


def _count_variants(probes: pa.RecordBatch, open_bits: int, half: int) -> np.ndarray:
    ball_sizes = np.array(
        [len(ball(open_bits, half - n_flipped)) for n_flipped in range(half + 1)]
    )
    return ball_sizes[np.bitwise_count(_unpack_probes(probes, open_bits)[1])]


def _match_candidates(probes: pa.RecordBatch, open_bits: int, radius: int) -> Columns:
    """Pair fingerprints sharing a variant with the one nearest to it, then verify distinct pairs.

    If the variant is the midpoint of a pair within the radius, both are also within the radius of
    that nearest fingerprint. Ties are broken by fingerprint, so retried tasks emit identical edges.
    """
    fingerprints, flipped = _unpack_probes(probes.sort_by("fingerprint"), open_bits)
    half = (radius + 1) // 2
    variants = []
    probe_idx = []
    for n_flipped in range(half + 1):
        rows = np.flatnonzero(np.bitwise_count(flipped) == n_flipped)
        masks = ball(open_bits, half - n_flipped)
        variants.append(((fingerprints ^ flipped)[rows, None] ^ masks).ravel())
        probe_idx.append(np.repeat(rows, len(masks)))
    variants = np.concatenate(variants)
    probe_idx = np.concatenate(probe_idx)

    order = np.argsort(variants)
    is_run_start = run_start_mask(variants[order])
    collision_idx = order[~(is_run_start & np.append(is_run_start[1:], True))]
    variants = variants[collision_idx]
    probe_idx = probe_idx[collision_idx]
    is_run_start = run_start_mask(variants)
    distance_keys = (
        np.bitwise_count(variants ^ fingerprints[probe_idx]).astype(int) << 32
        | probe_idx
    )
    nearest = (
        np.minimum.reduceat(distance_keys, np.flatnonzero(is_run_start)) & 0xFFFFFFFF
    )

    pairs = distinct(nearest[np.cumsum(is_run_start) - 1] << 32 | probe_idx)
    left = fingerprints[pairs >> 32]
    right = fingerprints[pairs & 0xFFFFFFFF]
    within_radius = np.bitwise_count(left ^ right) <= radius
    return spanning_stars(
        left[within_radius].view(np.int64), right[within_radius].view(np.int64)
    )
