"""Run the streaming jobs by replaying an archive in increments, restarting after each one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadstead.models.splits import with_split
from roadstead.plans.datasets import build_weather
from roadstead.queries import inputs
from roadstead.runtime import create_scratch_dir
from roadstead.sources.archive import (
    Archive,
    split_feed_into_increments,
    split_files_into_increments,
    restore_files,
)
from roadstead.sources.warehouse import Warehouse
from roadstead.streaming import live_tables
from roadstead.streaming.arrival_forecasts import ArrivalForecasts, train_live_model
from roadstead.streaming.csv_ingest import CsvIngest
from roadstead.streaming.feed import FeedJob

NUM_INCREMENTS = 3


def _replay_feed(
    job_class: type[FeedJob], warehouse: Warehouse, folder: str
) -> DataFrame:
    spark = warehouse.spark
    job = job_class(warehouse, create_scratch_dir(spark, "feed"), inputs.QUERY_SETTINGS)
    for increment in split_feed_into_increments(
        Archive(spark, folder).feed(), NUM_INCREMENTS
    ):
        increment.write.mode("append").parquet(job.source)
        job.catch_up()
    return job.read()


def stream_csv_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally ingest all daily files as they arrive out of order, and return bronze."""
    job = CsvIngest(Warehouse.temporary(spark), create_scratch_dir(spark, "landing"))
    for increment in split_files_into_increments(
        Archive(spark, folder).csv_lines(), NUM_INCREMENTS
    ):
        restore_files(increment, job.source)
        job.catch_up()
    return job.read()


def stream_hourly_port_state(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the feed and return hourly congestion metrics."""
    return _replay_feed(live_tables.HourlyPortState, Warehouse.temporary(spark), folder)


def stream_visit_delays(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the feed and return visits with their delays."""
    return _replay_feed(live_tables.VisitDelays, Warehouse.temporary(spark), folder)


def stream_ship_latest_state(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the feed and return each ship's latest position, measures and waiting flag."""
    return _replay_feed(live_tables.ShipState, Warehouse.temporary(spark), folder)


def stream_weather_enrichment(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the feed and return deduplicated pings with distance to port and hourly weather."""
    warehouse = Warehouse.temporary(spark)
    build_weather(warehouse, *Archive(spark, folder).responses())
    return _replay_feed(live_tables.WeatherEnrichment, warehouse, folder)


def stream_arrival_forecasts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each visit's actual delay and the delay a saved model forecast at arrival.

    The model is fitted on the archive's train and validation visits, so only the forecasts for
    later visits are ``out_of_sample``.
    """
    warehouse = inputs.create_bronze_warehouse(spark, folder)
    build_weather(warehouse, *Archive(spark, folder).responses())
    train_live_model(warehouse, warehouse.bronze.read(), inputs.QUERY_SETTINGS)
    forecasts = _replay_feed(ArrivalForecasts, warehouse, folder)
    return with_split(forecasts).selectExpr(
        *forecasts.columns, "NOT in_final_fit AS out_of_sample"
    )
