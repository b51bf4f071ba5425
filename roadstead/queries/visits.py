"""Queries for port visits, wait times and hourly congestion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadstead.operators import congestion, visits
from roadstead.operators.imputation import DIMENSION_COLUMNS, impute
from roadstead.operators.kinematics import mooring_transition
from roadstead.operators.pings import to_port_pings
from roadstead.operators.tracks import Tracks
from roadstead.plans.gold import update_visits
from roadstead.queries import inputs
from roadstead.reports import delays
from roadstead.sources.archive import Archive


def visit_delays(spark: SparkSession, folder: str) -> DataFrame:
    """Return each ship's port visits with the wait time until mooring."""
    return inputs.visits(spark, folder)


def multi_port_visit_delays(spark: SparkSession, folder: str) -> DataFrame:
    """Compute ``visit_delays`` for every port in the archive in a single pass over the feed."""
    archive = Archive(spark, folder)
    return visits.find_port_visits(to_port_pings(archive.feed(), archive.port_areas()))


def stitch_batch_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Map visits from independently built batches to visits across the full history."""
    bronze = inputs.pings(spark, folder, "batch")
    batch_pings = Tracks(bronze, measures=[visits.VISIT_ID], scope=["batch"]).pings()
    return visits.stitch_batch_visits(batch_pings)


def visit_table_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert visits one batch at a time and return the stored visit table."""
    return update_visits(inputs.create_bronze_warehouse(spark, folder))


def mooring_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Return pings where a ship's status changed to moored, which determine port throughput."""
    bronze = inputs.pings(spark, folder, "latitude", "longitude", "status")
    flagged_pings = Tracks(
        bronze, measures=[visits.VISIT_ID, mooring_transition()]
    ).pings()
    return flagged_pings.filter("turned_moored").drop("status", "turned_moored")


def hourly_port_state(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the ship count, mean speed and number of newly moored ships per hour."""
    return congestion.compute_hourly_port_state(Archive(spark, folder).pings())


def hourly_recent_wait(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the mean wait of ships that moored in each hour and its trailing 24-hour average."""
    return congestion.compute_hourly_recent_wait(inputs.visits(spark, folder))


def hourly_waiting_queue(spark: SparkSession, folder: str) -> DataFrame:
    """Return on-the-hour snapshots of ships in the area, waiting ships and their elapsed wait."""
    return congestion.compute_hourly_waiting_queue(inputs.visits(spark, folder))


def mooring_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many visits end in mooring."""
    return delays.mooring_rate(inputs.visits(spark, folder))


def delay_buckets(spark: SparkSession, folder: str) -> DataFrame:
    """Group moored visits into five wait time buckets."""
    return delays.delay_buckets(inputs.visits(spark, folder))


def approx_visit_delay_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the wait time distribution of moored visits using approximate quantiles."""
    return delays.delay_distribution(inputs.visits(spark, folder))


def delay_by_local_shift(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize wait times by the port's work shift at arrival, in local time."""
    return delays.delay_by_shift(inputs.load_labeled_visits(spark, folder))


def delay_by_size_and_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize typical and upper-tail wait times by ship size class and weather at arrival."""
    track_columns = ("latitude", "longitude", "sog", "status")
    bronze = inputs.pings(
        spark, folder, *track_columns, "vessel_type", *DIMENSION_COLUMNS
    )
    labeled_pings = impute(
        bronze, columns=["length", "sog"], measures=[visits.visit_delay()]
    )
    weather = Archive(spark, folder).weather().select("hour_key", "weather_code")
    return delays.delay_by_size_and_weather(
        congestion.join_hourly_metrics(
            visits.filter_labeled_visits(labeled_pings), weather
        )
    )
