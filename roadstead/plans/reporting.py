"""Registry of named reports that can be computed from a warehouse."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame

from roadstead import schemas
from roadstead.operators import congestion, imputation, visits
from roadstead.operators.kinematics import dwell
from roadstead.plans.gold import stored_pings
from roadstead.reports import delays, profiles, quality, recalculation, rules, traffic
from roadstead.settings import DEFAULTS, Rules, Settings
from roadstead.sources.warehouse import Warehouse


@dataclass(frozen=True)
class ReportInputs:
    """Input datasets for reports, each loaded lazily on first access."""

    warehouse: Warehouse
    settings: Settings

    @property
    def rules(self) -> Rules:
        """The configured tracking rules."""
        return self.settings.rules

    @cached_property
    def pings(self) -> DataFrame:
        """Bronze pings, deduplicated by ship and second."""
        return stored_pings(self.warehouse)

    @cached_property
    def silver(self) -> DataFrame:
        """Imputed pings with their visit ID and both dwell times."""
        measures = [visits.VISIT_ID, dwell(self.rules)]
        return imputation.impute(self.pings, self.rules, measures=measures)

    @cached_property
    def gold(self) -> DataFrame:
        """The stored gold dataset."""
        return schemas.project(self.warehouse.gold.read(), schemas.GOLD)

    @cached_property
    def visits(self) -> DataFrame:
        """All visits in bronze."""
        return visits.find_visits(self.pings, self.settings)


REPORTS: dict[str, Callable[[ReportInputs], DataFrame]] = {
    "bronze_validation": lambda data: quality.bronze_validation(
        data.warehouse.bronze.read()
    ),
    "day_coverage": lambda data: traffic.day_coverage(data.pings),
    "status_counts": lambda data: traffic.status_counts(data.pings),
    "type_medians": lambda data: imputation.compute_type_medians(
        data.pings, data.rules.exact_medians
    ),
    "imputation_audit": lambda data: quality.imputation_audit(data.silver),
    "dwell_reset_audit": lambda data: quality.dwell_reset_audit(data.silver),
    "gold_rules": lambda data: rules.check_gold(data.gold, data.settings),
    "ping_intervals": lambda data: quality.acceleration_intervals(
        data.gold, data.rules
    ),
    "numeric_profile": lambda data: profiles.compute_approximate_profile(data.gold),
    "cleaning_impact": lambda data: quality.cleaning_impact(data.gold, data.rules),
    "null_profile": lambda data: profiles.compute_null_profile(
        data.warehouse.merged.read()
    ),
    "key_features": lambda data: profiles.compute_exact_profile(
        data.warehouse.merged.read()
    ),
    "weather_coverage": lambda data: quality.weather_coverage(
        data.pings, data.warehouse.weather.read()
    ),
    "daily_volume": lambda data: traffic.daily_volume(data.gold),
    "monthly_volume": lambda data: traffic.monthly_volume(data.gold),
    "weekend_comparison": lambda data: traffic.weekend_comparison(data.gold),
    "vessel_types": lambda data: traffic.vessel_type_summary(data.gold),
    "hourly_port_state": lambda data: congestion.compute_hourly_port_state(
        data.pings, data.rules
    ),
    "hourly_recent_wait": lambda data: congestion.compute_hourly_recent_wait(
        data.visits
    ),
    "hourly_waiting_queue": lambda data: congestion.compute_hourly_waiting_queue(
        data.visits
    ),
    "mooring_rate": lambda data: delays.mooring_rate(data.visits),
    "delay_buckets": lambda data: delays.delay_buckets(data.visits),
    "delay_distribution": lambda data: delays.delay_distribution(data.visits),
    "delay_by_shift": lambda data: delays.delay_by_shift(
        visits.filter_labeled_visits(data.visits, data.rules),
        data.settings.port.time_zone,
    ),
    "delay_by_size_and_weather": lambda data: delays.delay_by_size_and_weather(
        data.warehouse.clean.read()
    ),
    "stitched_visits": lambda data: visits.stitch_batch_visits(
        data.warehouse.batch_gold.read(), data.rules
    ),
    "gold_recalculation_audit": lambda data: recalculation.audit_derived_columns(
        data.warehouse.batch_gold.read(), data.settings
    ),
}


def publish_report(
    warehouse: Warehouse, name: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute one of ``REPORTS``, overwrite ``reports/<name>``, and return the written table."""
    report = REPORTS[name](ReportInputs(warehouse, settings))
    table = warehouse.table(f"reports/{name}", report.schema)
    table.overwrite(report)
    return table.read()
