"""Lookup joins that choose a join strategy from the lookup table's measured size."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from roadstead.runtime import materialize_with_size

BROADCAST_LIMIT_CONF_KEY = "spark.roadstead.maxBroadcastBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024


def broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum size in bytes of a broadcast table."""
    return int(spark.conf.get(BROADCAST_LIMIT_CONF_KEY, str(DEFAULT_BROADCAST_LIMIT)))


@dataclass(frozen=True)
class LookupTable:
    """A materialized table of known size. All broadcast hints go through this class.

    Lookups by hour, vessel type or file are small relative to pings, and their join keys can be
    heavily skewed. Broadcasting them avoids shuffling the pings on a skewed key. A lookup over the
    limit falls back to a shuffle join, where adaptive query execution splits skewed partitions.
    """

    rows: DataFrame
    size_in_bytes: int

    @classmethod
    def of(cls, df: DataFrame) -> LookupTable:
        """Materialize ``df`` and record its size."""
        return cls(*materialize_with_size(df))

    @property
    def fits(self) -> bool:
        """Whether this table is small enough to broadcast."""
        return self.size_in_bytes <= broadcast_limit(self.rows.sparkSession)

    def attach_to(
        self, df: DataFrame, join_keys: Sequence[str], how: str = "left"
    ) -> DataFrame:
        """Join ``df`` to this table on ``join_keys``, broadcasting this table if it fits."""
        return df.join(
            broadcast(self.rows) if self.fits else self.rows, list(join_keys), how
        )
