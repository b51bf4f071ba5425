"""Base class for live report feed jobs, with exactly-once ingestion of pings."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import date_sub, pmod, unix_date
from pyspark.sql.types import StructType

from roadstead import schemas
from roadstead.errors import ValidationError
from roadstead.frames import Expression, as_column, with_columns
from roadstead.functions.clock import utc_date
from roadstead.operators.joins import LookupTable
from roadstead.operators.pings import geofence, to_pings
from roadstead.schemas import BIGINT, DATE, INT, PING_KEY, struct
from roadstead.sources.tables import Table, build_partition_path
from roadstead.streaming.job import StreamJob

_LAYOUT_SETTING_NAMES = ("ledger_days", "ledger_slots", "ship_buckets")


def build_report_schema(*columns: str) -> StructType:
    """Build a schema from the ping key and the given report columns."""
    return StructType([schemas.REPORT[name] for name in (*PING_KEY, *columns)])


class FeedJob(StreamJob):
    """Streams reports from Parquet files that arrive in order of receipt.

    A watermark would drop late reports, and deduplicating without one would grow the state store
    without bound. Instead, ingested pings are stored in a ledger table partitioned by event-time
    *period* (one day by default). Each micro-batch is bounded in size, scans the keys of the
    affected periods, and shuffles only the keys that match its own ships and days.

    Micro-batches are assigned round-robin to a fixed number of *slots* per period and merged with
    the slot's existing rows. This bounds the partition count regardless of trigger frequency.
    """

    ping_columns: StructType

    def stream(self) -> DataFrame:
        storage = self.settings.storage
        layout = {name: getattr(storage, name) for name in _LAYOUT_SETTING_NAMES}
        layout_path = self.warehouse.location / f"live/{self.name}/layout.json"
        if (stored_layout := layout_path.read_json()) is None:
            layout_path.write_json(layout)
        elif stored_layout != layout:
            raise ValidationError(
                f"the tables of {self.name} are laid out for {stored_layout}"
            )
        reader = self.warehouse.spark.readStream.schema(schemas.FEED)
        return reader.option("maxBytesPerTrigger", storage.max_trigger_bytes).parquet(
            self.source
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        day = utc_date("base_date_time")
        in_scope = geofence(batch_df, self.settings)
        ship_days = LookupTable.of(in_scope.select("mmsi", day.alias("day")).distinct())
        periods = self.periods_of(ship_days.rows, "day")
        if not periods:
            return
        self.ledger.recover()
        # Deduplicate against earlier batches only, so a replay ignores its own previous writes.
        existing = with_columns(
            self.admitted(periods).filter(f"increment < {batch_id}"), day=day
        )
        existing = ship_days.attach_to(existing, ["mmsi", "day"], "left_semi").select(
            *PING_KEY
        )
        new_pings = to_pings(batch_df, self.settings).join(
            existing, list(PING_KEY), "left_anti"
        )
        new_pings = with_columns(self.prepare(new_pings), period=self._period(day))
        self.append(self.ledger, new_pings, PING_KEY, batch_id)
        self.apply(
            self.admitted(periods).filter(f"increment = {batch_id}"), periods, batch_id
        )

    def prepare(self, pings: DataFrame) -> DataFrame:
        """Add any ``ping_columns`` that are missing from the source reports."""
        return pings

    def apply(
        self, new_pings: DataFrame, periods: Collection[date], batch_id: int
    ) -> None:
        """Update the job's tables from newly ingested pings, which fall within ``periods``."""

    def table(self, name: str, schema: StructType, *partition_by: str) -> Table:
        """Return a table stored alongside this job's checkpoint."""
        return self.warehouse.table(f"live/{self.name}/{name}", schema, *partition_by)

    @property
    def ledger(self) -> Table:
        """The table of all pings ingested so far."""
        schema = struct(self.ping_columns, increment=BIGINT, period=DATE, slot=INT)
        return self.table("pings", schema, "period", "slot")

    def admitted(self, periods: Collection[date]) -> DataFrame:
        """Read the ledger partitions for the given periods."""
        return self.ledger.read_partitions(
            [build_partition_path(period=start) for start in periods]
        )

    def periods_of(self, df: DataFrame, day: Expression) -> set[date]:
        """Return the distinct period start dates for the date expression ``day``."""
        return {start for (start,) in df.select(self._period(day)).distinct().collect()}

    def append(
        self, table: Table, df: DataFrame, key: Sequence[str], batch_id: int
    ) -> None:
        """Write a micro-batch to its slot in ``table``. Replays are idempotent on ``key``."""
        completed_cycles, slot = divmod(batch_id, self.settings.storage.ledger_slots)
        output_df = with_columns(df, increment=f"{batch_id}L", slot=str(slot))
        if completed_cycles:
            table.upsert(output_df, key)
        else:
            table.replace_partitions(output_df)

    def _period(self, day: Expression) -> Column:
        day = as_column(day)
        return date_sub(day, pmod(unix_date(day), self.settings.storage.ledger_days))
