"""Input layers for queries, derived from an archive with minimal intermediate steps."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from roadstead.operators import layers
from roadstead.operators.congestion import (
    join_hourly_metrics,
    compute_hourly_port_state,
)
from roadstead.operators.imputation import impute
from roadstead.operators.joins import LookupTable
from roadstead.operators.pings import extract_port_reports
from roadstead.operators.visit_features import to_visit_features
from roadstead.operators.visits import find_visits, filter_labeled_visits
from roadstead.plans.bronze import load_feed
from roadstead.runtime import run_concurrently, materialize
from roadstead.schemas import PING_KEY, REPORT
from roadstead.settings import DEFAULTS, Settings
from roadstead.sources.archive import Archive
from roadstead.sources.warehouse import Warehouse

# Model sizes match the job defaults. Archives may be small, so require fewer labeled pings and run
# fewer tuning trials. Replays stream months of data at a time, so use a coarser ledger.
QUERY_SETTINGS = DEFAULTS.override(
    features={"min_labeled_pings": 100},
    training={"trials": 4},
    storage={"ledger_days": 32},
)

_NON_KEY_COLUMNS = tuple(name for name in REPORT.names if name not in PING_KEY)


def pings(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """Return the key and ``columns`` of the deduplicated pings, materialized for reuse."""
    return materialize(Archive(spark, folder).pings().selectExpr(*PING_KEY, *columns))


def silver(spark: SparkSession, folder: str) -> DataFrame:
    """Return pings with all report columns, with missing values imputed and flagged."""
    return impute(pings(spark, folder, *_NON_KEY_COLUMNS))


def create_bronze_warehouse(spark: SparkSession, folder: str) -> Warehouse:
    """Create a temporary warehouse with the archive's pings loaded into bronze."""
    warehouse = Warehouse.temporary(spark, daily_bronze=False)
    load_feed(warehouse, Archive(spark, folder).feed())
    return warehouse


def load_pings_with_port_state(spark: SparkSession, folder: str) -> DataFrame:
    """Load pings with imputed speed and hourly port state, as in gold."""
    bronze = pings(spark, folder, "sog", "status")
    return join_hourly_metrics(
        impute(bronze, columns=["sog"]), compute_hourly_port_state(bronze)
    )


def gold(
    spark: SparkSession, folder: str, columns: Sequence[str] = _NON_KEY_COLUMNS
) -> DataFrame:
    """Return pings with the given report columns plus all derived gold and intermediate columns."""
    reports = extract_port_reports(Archive(spark, folder).feed()).selectExpr(
        *PING_KEY, *columns, "seq"
    )
    # The track-building shuffle also deduplicates, keeping the first report per ship and second.
    return layers.enrich(layers.build_gold_tracks(reports, precedence=["seq"])).drop(
        "seq"
    )


def merged(
    spark: SparkSession, folder: str, columns: Sequence[str] = _NON_KEY_COLUMNS
) -> DataFrame:
    """Return ``gold`` joined with hourly weather."""
    enriched, weather = run_concurrently(
        spark,
        lambda: gold(spark, folder, columns),
        lambda: LookupTable.of(Archive(spark, folder).weather()),
    )
    return weather.attach_to(enriched, ["hour_key"])


def clean(spark: SparkSession, folder: str) -> DataFrame:
    """Return the part of the clean dataset needed to build visit features."""
    return layers.limit_outliers(merged(spark, folder, layers.MEASURED_COLUMNS))


def create_merged_warehouse(spark: SparkSession, folder: str) -> Warehouse:
    """Create a temporary warehouse containing the merged dataset."""
    warehouse = Warehouse.temporary(spark)
    warehouse.merged.overwrite(merged(spark, folder))
    return warehouse


def with_clean(spark: SparkSession, folder: str) -> Warehouse:
    """Create a temporary warehouse containing the clean dataset."""
    warehouse = Warehouse.temporary(spark)
    warehouse.clean.overwrite(layers.to_clean(merged(spark, folder)))
    return warehouse


def visits(spark: SparkSession, folder: str) -> DataFrame:
    """Return all visits with their delays."""
    return find_visits(Archive(spark, folder).pings())


def load_labeled_visits(
    spark: SparkSession, folder: str, at_entry: Sequence[str] = ()
) -> DataFrame:
    """Load the visits that remain labeled in the clean dataset."""
    return filter_labeled_visits(
        find_visits(Archive(spark, folder).pings(), at_entry=at_entry)
    )


def visit_features(
    spark: SparkSession, folder: str, settings: Settings = QUERY_SETTINGS
) -> DataFrame:
    """Build the visit feature table for the configured feature mode."""
    return to_visit_features(clean(spark, folder), settings.features)
