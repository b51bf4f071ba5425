"""Ingest daily CSV files into the bronze table as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame

from roadstead import schemas
from roadstead.frames import with_columns
from roadstead.operators.pings import deduplicate_by_key
from roadstead.settings import DEFAULTS, Settings
from roadstead.sources import daily_files
from roadstead.sources.delivery import DAILY_KEY, Delivery
from roadstead.sources.warehouse import Warehouse
from roadstead.streaming.job import StreamJob

FILES_PER_TRIGGER = 200


class CsvIngest(StreamJob):
    """Upserts each new file into its daily partition, including late and out-of-order files.

    Each row records its source file. Duplicates for the same ship and second are resolved by the
    earliest file name, regardless of arrival order, so the result matches a batch load.
    """

    name = "csv_ingest"

    def __init__(
        self,
        warehouse: Warehouse,
        source: str,
        settings: Settings = DEFAULTS,
        files_per_trigger: int = FILES_PER_TRIGGER,
    ) -> None:
        super().__init__(warehouse, source, settings)
        self.files_per_trigger = files_per_trigger

    def stream(self) -> DataFrame:
        return daily_files.stream_lines(
            self.warehouse.spark, self.source, self.files_per_trigger
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        # A micro-batch does not expose its input files, so reading headers needs an extra pass.
        # Cache the lines to avoid decompressing them again for parsing.
        try:
            self._merge(Delivery.of(daily_files.with_line_sort_key(batch_df.persist())))
        finally:
            batch_df.unpersist()

    def _merge(self, delivery: Delivery) -> None:
        bronze = self.warehouse.bronze
        bronze.recover()
        partitions = bronze.partitions_of(delivery.days())
        candidates = with_columns(
            delivery.pings(self.settings), stored="false"
        ).unionByName(with_columns(bronze.read_partitions(partitions), stored="true"))
        deduplicated = deduplicate_by_key(
            candidates, DAILY_KEY, ["source_file", "stored"]
        )
        bronze.upsert(deduplicated.filter("NOT stored"), DAILY_KEY)

    def read(self) -> DataFrame:
        return schemas.project(
            self.warehouse.bronze.read(missing_ok=True), schemas.BRONZE
        )
