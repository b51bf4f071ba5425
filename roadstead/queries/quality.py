"""Data quality audits and traffic summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadstead import schemas
from roadstead.operators.congestion import (
    join_hourly_metrics,
    compute_hourly_port_state,
)
from roadstead.operators.imputation import DIMENSION_COLUMNS, IMPUTED_COLUMNS, impute
from roadstead.operators.kinematics import acceleration, dwell
from roadstead.operators.layers import MEASURED_COLUMNS
from roadstead.operators.ping_features import distance_to_port
from roadstead.operators.visits import visit_delay
from roadstead.plans import datasets
from roadstead.queries import inputs, pings
from roadstead.reports import profiles, quality, rules, traffic
from roadstead.runtime import materialize
from roadstead.sources.archive import Archive

PREVIEW_ROWS = 10


def key_uniqueness(spark: SparkSession, folder: str) -> DataFrame:
    """Report duplicate (ship, timestamp) keys in the raw feed."""
    return quality.key_uniqueness(Archive(spark, folder).feed())


def bronze_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Report the volume, time range and extreme values of each bronze batch."""
    return quality.bronze_validation(Archive(spark, folder).pings())


def imputation_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count the values still missing after each imputation tier."""
    return quality.imputation_audit(
        impute(inputs.pings(spark, folder, "vessel_type", *IMPUTED_COLUMNS))
    )


def ping_interval_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the ping intervals used to compute acceleration."""
    return quality.acceleration_intervals(pings.ping_acceleration(spark, folder))


def dwell_reset_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report dwell time carried over from a ship's earlier visits, before and after cleaning."""
    return quality.dwell_reset_audit(pings.dwell_times(spark, folder))


def cleaning_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Report clipped accelerations, removed labels and value ranges after cleaning."""
    bronze = inputs.pings(spark, folder, "latitude", "longitude", "sog", "status")
    measures = [acceleration(), dwell(), visit_delay()]
    return quality.cleaning_impact(impute(bronze, columns=["sog"], measures=measures))


def weather_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Report the hours in which pings are missing weather or wave data."""
    archive = Archive(spark, folder)
    return quality.weather_coverage(archive.pings(), archive.weather())


def sanity_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Report violations of each data quality rule in the raw feed and the gold layer."""
    gold = inputs.gold(spark, folder, MEASURED_COLUMNS).select(
        *rules.CHECKED_GOLD_COLUMNS
    )
    return datasets.check_layers(Archive(spark, folder).feed(), materialize(gold))


def dataset_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the size, time range, ships, visits and labels of the stored merged dataset."""
    return datasets.verify_merged(inputs.create_merged_warehouse(spark, folder))


def null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Report missing values and a quality grade for each column of the merged dataset."""
    return profiles.compute_null_profile(
        schemas.project(inputs.merged(spark, folder), schemas.MERGED)
    )


def key_feature_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exact summary statistics for the six key features of the merged dataset."""
    return profiles.compute_exact_profile(
        inputs.merged(spark, folder, MEASURED_COLUMNS)
    )


def approx_numeric_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile 17 numeric gold features using approximate quartiles."""
    return profiles.compute_approximate_profile(
        inputs.gold(spark, folder, [*MEASURED_COLUMNS, "heading"])
    )


def earliest_pings_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten earliest gold pings with their main features."""
    bronze = inputs.pings(spark, folder, "latitude", "longitude", "sog", "status")
    features = impute(bronze, columns=["sog"], measures=[acceleration(), visit_delay()])
    preview = join_hourly_metrics(features, compute_hourly_port_state(bronze)).select(
        *schemas.PING_KEY,
        "sog",
        distance_to_port().alias("distance_to_port"),
        "acceleration",
        "ship_density",
        "delay_minutes",
    )
    return traffic.get_top_n_rows(preview, ["base_date_time", "mmsi"], PREVIEW_ROWS)


def day_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """List every day in the loaded period, flagging days without data."""
    return traffic.day_coverage(Archive(spark, folder).pings())


def daily_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Compute ping count, ship count, mean speed and mean density per day."""
    return traffic.daily_volume(inputs.load_pings_with_port_state(spark, folder))


def monthly_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate traffic by month of the year, across all years."""
    return traffic.monthly_volume(
        impute(inputs.pings(spark, folder, "sog"), columns=["sog"])
    )


def weekend_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Compare congestion and speed between weekends and weekdays."""
    return traffic.weekend_comparison(inputs.load_pings_with_port_state(spark, folder))


def vessel_type_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize ship count, ping count, speed and size per vessel type."""
    bronze = inputs.pings(spark, folder, "vessel_type", "sog", *DIMENSION_COLUMNS)
    return traffic.vessel_type_summary(
        impute(bronze, columns=["sog", "length", "draft"])
    )


def status_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count pings per navigation status, most frequent first."""
    return traffic.status_counts(Archive(spark, folder).pings())


def approx_ship_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct ship counts in the unfiltered feed per day, month, year and overall."""
    return traffic.approximate_ship_counts(Archive(spark, folder).feed())
