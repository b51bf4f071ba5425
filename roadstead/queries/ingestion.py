"""Queries that ingest delivered files and the raw feed into bronze."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadstead import schemas
from roadstead.plans import bronze
from roadstead.plans.end_to_end import deliver_to_gold
from roadstead.plans.gold import build_gold
from roadstead.queries import inputs
from roadstead.runtime import create_scratch_dir
from roadstead.sources.archive import Archive, restore_files
from roadstead.sources.daily_files import LandingZone
from roadstead.sources.delivery import Delivery
from roadstead.sources.warehouse import Warehouse


def _load_delivery(spark: SparkSession, folder: str) -> Delivery:
    return Delivery.of(Archive(spark, folder).csv_lines())


def _create_landing_zone(spark: SparkSession, folder: str) -> LandingZone:
    landing_dir = create_scratch_dir(spark, "landing")
    restore_files(Archive(spark, folder).csv_lines(), landing_dir)
    return LandingZone(spark, landing_dir)


def _create_loaded_warehouse(spark: SparkSession, folder: str) -> Warehouse:
    warehouse = Warehouse.temporary(spark)
    bronze.load_feed(warehouse, Archive(spark, folder).feed())
    return warehouse


def parse_ais_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Parse well-formed CSV lines into typed AIS reports using each source file's header."""
    return _load_delivery(spark, folder).reports()


def ingest_daily_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Load all daily files into an empty bronze table and return it."""
    warehouse = Warehouse.temporary(spark)
    bronze.load_days(warehouse, _create_landing_zone(spark, folder))
    return schemas.project(warehouse.bronze.read(missing_ok=True), schemas.BRONZE)


def ingest_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine the CSV lines rejected by the daily load and return them with their reasons."""
    warehouse = Warehouse.temporary(spark)
    bronze.quarantine(warehouse, _load_delivery(spark, folder))
    return schemas.project(
        warehouse.quarantine.read(missing_ok=True), schemas.QUARANTINE
    )


def ingest_resume_after_stop(spark: SparkSession, folder: str) -> DataFrame:
    """Resume a backfill interrupted between writing and logging a day, and return the load log."""
    warehouse = Warehouse.temporary(spark)
    landing = _create_landing_zone(spark, folder)
    files_per_day = landing.files_per_day
    days = (
        bronze.days_between(min(files_per_day), max(files_per_day))
        if files_per_day
        else []
    )
    if days:
        num_completed = min(bronze.DAYS_PER_STEP, len(days) // 2)
        bronze.backfill(warehouse, landing, days[:num_completed])
        bronze.load_days(warehouse, landing, [days[num_completed]])
    return bronze.backfill(warehouse, landing, days)


def bronze_pings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the port's cargo and tanker pings from the day-partitioned bronze table.

    Pings are deduplicated by ship and second.
    """
    return schemas.project(
        _create_loaded_warehouse(spark, folder).bronze.read(), schemas.BRONZE
    )


def bronze_upsert_redelivery(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the daily files by ship and timestamp, and return bronze with each row's change type."""
    merged = bronze.upsert_delivery(
        _create_loaded_warehouse(spark, folder), _load_delivery(spark, folder)
    )
    return merged.select(*schemas.BRONZE.names, "change")


def bronze_replace_days(spark: SparkSession, folder: str) -> DataFrame:
    """Overwrite the bronze partitions covered by the daily files and summarize changes per day."""
    return bronze.replace_days(
        _create_loaded_warehouse(spark, folder), _load_delivery(spark, folder)
    )


def delivery_to_gold_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Rerun a daily-file refresh that was interrupted after the bronze upsert, and return gold."""
    warehouse = inputs.create_bronze_warehouse(spark, folder)
    landing = _create_landing_zone(spark, folder)
    build_gold(warehouse)
    bronze.upsert_delivery(warehouse, Delivery.landed(landing))
    return deliver_to_gold(warehouse, landing)
