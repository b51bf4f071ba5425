"""Ping-level queries, from individual features to full persisted datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadstead import schemas
from roadstead.frames import with_columns
from roadstead.functions.vessel import length_class
from roadstead.operators import congestion, imputation, kinematics, ping_features
from roadstead.operators.imputation import DIMENSION_COLUMNS, MOTION_COLUMNS, impute
from roadstead.operators.visits import (
    VISIT_ID,
    find_visits,
    renumber_batch_visits,
    visit_delay,
)
from roadstead.plans import datasets, gold
from roadstead.queries import inputs
from roadstead.reports.recalculation import audit_derived_columns
from roadstead.runtime import run_concurrently
from roadstead.schemas import PING_KEY
from roadstead.settings import DEFAULTS
from roadstead.sources.archive import Archive
from roadstead.sources.warehouse import Warehouse


def type_medians(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the exact median draft, length and width for each vessel type."""
    return imputation.compute_type_medians(Archive(spark, folder).pings())


def approx_type_medians(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate ``type_medians`` with a quantile sketch, within a rank error of 1 in 10,000."""
    return imputation.compute_type_medians(Archive(spark, folder).pings(), exact=False)


def silver_pings(spark: SparkSession, folder: str) -> DataFrame:
    """Return pings with missing values imputed and flagged, and invalid speeds removed."""
    return schemas.project(inputs.silver(spark, folder), schemas.SILVER)


def vessel_geometry(spark: SparkSession, folder: str) -> DataFrame:
    """Compute vessel area, dimension ratio, draft-to-length ratio and length class per ping."""
    silver = impute(
        inputs.pings(spark, folder, "vessel_type", *DIMENSION_COLUMNS),
        columns=DIMENSION_COLUMNS,
    )
    features = with_columns(
        ping_features.with_geometry(silver), length_class=length_class("length")
    )
    return features.select(*PING_KEY, *schemas.GEOMETRY.names, "length_class")


def calendar_features(spark: SparkSession, folder: str) -> DataFrame:
    """Compute UTC hour, weekday, month, their cyclical encodings and shift flags per ping."""
    features = ping_features.with_calendar(Archive(spark, folder).pings())
    return features.select(*PING_KEY, "hour_key", *schemas.CALENDAR.names)


def port_approach_features(spark: SparkSession, folder: str) -> DataFrame:
    """Compute distance to port, both course error variants and the waiting area flag per ping."""
    bronze = inputs.pings(
        spark, folder, "latitude", "longitude", "status", *MOTION_COLUMNS
    )
    features = with_columns(
        ping_features.with_approach(impute(bronze, columns=MOTION_COLUMNS)),
        true_heading_error=ping_features.course_error(DEFAULTS.port, true_bearing=True),
    )
    return features.select(
        *PING_KEY,
        "distance_to_port",
        "heading_error",
        "true_heading_error",
        "is_in_waiting_area",
    )


def ping_acceleration(spark: SparkSession, folder: str) -> DataFrame:
    """Compute smoothed speed and unclipped acceleration along each ship's track."""
    bronze = inputs.pings(spark, folder, "sog")
    features = impute(bronze, columns=["sog"], measures=[kinematics.acceleration()])
    return features.select(*PING_KEY, "sog_smooth", "gap_seconds", "acceleration")


def dwell_times(spark: SparkSession, folder: str) -> DataFrame:
    """Compute cumulative stationary hours per ship and per visit."""
    bronze = inputs.pings(spark, folder, "sog")
    features = impute(bronze, columns=["sog"], measures=[VISIT_ID, kinematics.dwell()])
    return features.select(
        *PING_KEY, "visit_id", "ship_dwell_hours", "visit_dwell_hours"
    )


def pings_with_recent_wait(spark: SparkSession, folder: str) -> DataFrame:
    """Return each ping with its visit's delay and the port's trailing 24-hour average wait."""
    bronze = inputs.pings(spark, folder, "latitude", "longitude", "sog", "status")
    labeled_pings = impute(bronze, columns=["sog"], measures=[visit_delay()])
    return congestion.with_recent_wait(labeled_pings, find_visits(bronze)).select(
        *PING_KEY, "visit_id", "delay_minutes", "hour_key", "avg_waiting_time_last_24h"
    )


def rolling_ship_density(spark: SparkSession, folder: str) -> DataFrame:
    """Count the ships that reported in the one-hour window ending at each ping."""
    return congestion.with_rolling_density(inputs.pings(spark, folder))


def hourly_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Build and persist weather and wave data per UTC hour."""
    return datasets.build_weather(
        Warehouse.temporary(spark), *Archive(spark, folder).responses()
    )


def gold_pings(spark: SparkSession, folder: str) -> DataFrame:
    """Build and persist the 48-column gold dataset from the full stored bronze history."""
    return gold.build_gold(inputs.create_bronze_warehouse(spark, folder))


def gold_by_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Build and persist gold for all batches, processing each batch independently."""
    warehouse = inputs.create_bronze_warehouse(spark, folder)
    return gold.build_batch_gold(warehouse, gold.stored_batches(warehouse))


def renumbered_batch_gold(spark: SparkSession, folder: str) -> DataFrame:
    """Renumber and relabel ``gold_by_batch`` visits across batch boundaries for training."""
    return renumber_batch_visits(gold_by_batch(spark, folder))


def gold_recalculation_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count mismatches between stored and recomputed values per batch and derived column."""
    return audit_derived_columns(gold_by_batch(spark, folder))


def batch_gold_to_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Build and persist the clean dataset from independently built gold batches."""
    warehouse = inputs.create_bronze_warehouse(spark, folder)
    run_concurrently(
        spark,
        lambda: gold.build_batch_gold(warehouse, gold.stored_batches(warehouse)),
        lambda: datasets.build_weather(warehouse, *Archive(spark, folder).responses()),
    )
    return datasets.build_clean_from_batches(warehouse)


def gold_with_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Build and persist the 54-column merged dataset from stored gold and weather data."""
    warehouse = Warehouse.temporary(spark)
    run_concurrently(
        spark,
        lambda: gold.store_gold(warehouse, inputs.gold(spark, folder)),
        lambda: datasets.build_weather(warehouse, *Archive(spark, folder).responses()),
    )
    return datasets.build_merged(warehouse)


def clean_pings(spark: SparkSession, folder: str) -> DataFrame:
    """Build and persist the 53-column clean dataset from the stored merged dataset."""
    return datasets.build_clean(inputs.create_merged_warehouse(spark, folder))
