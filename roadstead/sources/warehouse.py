"""Location and partitioning of each dataset under the warehouse root directory."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from roadstead import schemas
from roadstead.runtime import create_scratch_dir
from roadstead.schemas import BIGINT, DATE, INT, STRING, struct
from roadstead.settings import Storage
from roadstead.sources.files import HadoopPath
from roadstead.sources.tables import Table

LOAD_LOG = struct(
    file_date=DATE,
    state=STRING,
    files=BIGINT,
    lines=BIGINT,
    stored_rows=BIGINT,
    ships=BIGINT,
)


def ship_bucket_sql(storage: Storage) -> str:
    """Return SQL that hashes ``mmsi`` to a bucket, used to partition tables updated per ship."""
    return f"int(pmod(xxhash64(mmsi), {storage.ship_buckets}))"


@dataclass(frozen=True)
class Warehouse:
    """The stored datasets for one port.

    With ``daily_bronze``, bronze is partitioned by batch and day, as daily file loads require.
    Otherwise it is partitioned by batch only, which yields fewer files if only full loads are used.
    """

    spark: SparkSession
    root: str
    daily_bronze: bool = True

    @classmethod
    def temporary(cls, spark: SparkSession, daily_bronze: bool = True) -> Warehouse:
        """Create an empty warehouse in shared scratch space, deleted on application exit."""
        return cls(spark, create_scratch_dir(spark, "warehouse"), daily_bronze)

    @property
    def location(self) -> HadoopPath:
        """The warehouse root directory."""
        return HadoopPath(self.spark, self.root)

    def table(self, name: str, schema: StructType, *partition_by: str) -> Table:
        """Return the table stored in the ``name`` subdirectory."""
        return Table(self.spark, (self.location / name).path, schema, partition_by)

    @property
    def bronze(self) -> Table:
        """Deduplicated pings with their source file, partitioned by batch and optionally by day."""
        schema = struct(schemas.BRONZE, source_file=STRING)
        partition_by = ("batch", "file_date") if self.daily_bronze else ("batch",)
        return self.table("bronze", schema, *partition_by)

    @property
    def quarantine(self) -> Table:
        """Rejected CSV lines, partitioned by file date."""
        return self.table(
            "quarantine", struct(schemas.QUARANTINE, file_date=DATE), "file_date"
        )

    @property
    def load_log(self) -> Table:
        """Backfill status and counts for each file date."""
        return self.table("load_log", LOAD_LOG, "file_date")

    @property
    def gold(self) -> Table:
        """Gold data for the full history, partitioned by the half-year of the ping timestamp."""
        return self.table("gold", struct(schemas.GOLD, half_year=STRING), "half_year")

    @property
    def batch_gold(self) -> Table:
        """Gold data built independently for each batch."""
        return self.table("batch_gold", struct(schemas.GOLD, batch=STRING), "batch")

    @property
    def weather(self) -> Table:
        """Weather and wave data per UTC hour."""
        return self.table("weather", schemas.HOURLY_WEATHER)

    @property
    def merged(self) -> Table:
        """Gold data joined with hourly weather."""
        return self.table("merged", schemas.MERGED)

    @property
    def clean(self) -> Table:
        """The merged dataset with outliers removed."""
        return self.table("clean", schemas.CLEAN)

    @property
    def visits(self) -> Table:
        """Visits and delays, updated incrementally with each batch."""
        schema = struct(schemas.VISITS, last_batch=STRING, ship_bucket=INT)
        return self.table("visits", schema, "ship_bucket")

    def visit_features(self, mode: str) -> Table:
        """Return the feature table for ``mode``, with one row per labeled visit."""
        return self.table(f"{mode}_features", schemas.VISIT_FEATURES[mode])

    @property
    def forecasts(self) -> Table:
        """Point forecasts per visit."""
        return self.table("forecasts", schemas.POINT_FORECASTS)
