"""Tables updated incrementally from the live feed, including corrections from late reports."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from roadstead import schemas
from roadstead.frames import with_columns, summarize
from roadstead.functions.clock import hour_key, utc_month
from roadstead.functions.numbers import null_above
from roadstead.functions.vessel import in_waiting_area, is_moored
from roadstead.operators.congestion import compute_reported_port_state
from roadstead.operators.joins import LookupTable
from roadstead.operators.ping_features import distance_to_port
from roadstead.operators.visits import DELAY_MINUTES, sessionize_intervals
from roadstead.schemas import BIGINT, BOOLEAN, DOUBLE, INT, STRING, TIMESTAMP, struct
from roadstead.settings import DEFAULTS, Settings
from roadstead.sources.tables import Table
from roadstead.sources.warehouse import Warehouse, ship_bucket_sql
from roadstead.streaming.feed import FeedJob, build_report_schema


class WeatherEnrichment(FeedJob):
    """Appends each ping once, enriched with its distance to the port and the hourly weather."""

    name = "weather_enrichment"
    ping_columns = struct(
        build_report_schema(), struct(distance_to_port=DOUBLE), schemas.HOURLY_WEATHER
    )

    def __init__(
        self, warehouse: Warehouse, source: str, settings: Settings = DEFAULTS
    ) -> None:
        super().__init__(warehouse, source, settings)
        self.weather = LookupTable.of(warehouse.weather.read())

    def prepare(self, pings: DataFrame) -> DataFrame:
        enriched = with_columns(
            pings,
            distance_to_port=distance_to_port(self.settings.port),
            hour_key=hour_key("base_date_time"),
        )
        return self.weather.attach_to(enriched, ["hour_key"])

    def read(self) -> DataFrame:
        return schemas.project(self.ledger.read(missing_ok=True), self.ping_columns)


class HourlyPortState(FeedJob):
    """Maintains hourly congestion metrics, recomputing hours with new pings from the ledger."""

    name = "hourly_port_state"
    ping_columns = build_report_schema("sog", "status")

    @property
    def hours(self) -> Table:
        """The hourly metrics table."""
        schema = struct(
            hour_key=TIMESTAMP,
            pings=BIGINT,
            ship_density=BIGINT,
            ships_at_anchor=BIGINT,
            ships_moored=BIGINT,
            avg_reported_speed=DOUBLE,
            month=STRING,
        )
        return self.table("hours", schema, "month")

    def apply(
        self, new_pings: DataFrame, periods: Collection[date], batch_id: int
    ) -> None:
        hour = hour_key("base_date_time")
        affected_hours = new_pings.select(hour.alias("hour_key")).distinct()
        pings = with_columns(self.admitted(periods), hour_key=hour)
        pings = LookupTable.of(affected_hours).attach_to(
            pings, ["hour_key"], "left_semi"
        )
        state = compute_reported_port_state(pings, self.settings.rules)
        self.hours.upsert(
            with_columns(state, month=utc_month("hour_key")), ["hour_key"]
        )

    def read(self) -> DataFrame:
        return self.hours.read(missing_ok=True).drop("month")


class VisitDelays(FeedJob):
    """Maintains visits and their wait times, using each ping's reported speed to detect mooring.

    New pings are merged using only a visit's first, last and mooring timestamps, without rereading
    its pings. Visits are partitioned by the month of their last ping, so old ones aren't rewritten.
    """

    name = "visit_delays"
    ping_columns = build_report_schema("latitude", "longitude", "sog", "status")

    @property
    def visits(self) -> Table:
        """The visits table."""
        schema = struct(struct(mmsi=BIGINT), schemas.VISIT_TIMES, month=STRING)
        return self.table("visits", schema, "month")

    def apply(
        self, new_pings: DataFrame, periods: Collection[date], batch_id: int
    ) -> None:
        table, rules = self.visits, self.settings.rules
        table.recover()
        if table.has_applied(str(batch_id)):
            return
        gap = rules.visit_gap_seconds
        moored = is_moored(rules, distance=distance_to_port(self.settings.port))
        pings = with_columns(
            new_pings,
            stretch=f"floor(unix_seconds(base_date_time) / {gap})",
            t_enter="base_date_time",
            t_last="base_date_time",
            t_moored=when(moored, col("base_date_time")),
            n_pings="1L",
        )
        new_intervals = self._merge(pings, "stretch")

        min_month = utc_month(
            f"timestamp '{min(periods)} 00:00:00Z' - INTERVAL {gap} SECONDS"
        )
        cutoffs = summarize(
            new_pings, ["mmsi"], reach=f"min(unix_seconds(base_date_time)) - {gap}"
        )
        affected_visits = (
            table.read(missing_ok=True)
            .filter(col("month") >= min_month)
            .join(cutoffs, "mmsi")
            .filter("unix_seconds(t_last) >= reach")
        )
        intervals = new_intervals.unionByName(
            affected_visits.select(*new_intervals.columns)
        )
        merged = self._merge(
            sessionize_intervals(intervals, "t_enter", "t_last", "visit", rules),
            "visit",
        )
        updates = with_columns(
            merged, delay_minutes=DELAY_MINUTES, month=utc_month("t_last")
        )
        table.upsert(
            updates,
            ["mmsi", "t_enter"],
            outdated=affected_visits,
            change_id=str(batch_id),
        )

    @staticmethod
    def _merge(intervals: DataFrame, group_column: str) -> DataFrame:
        return summarize(
            intervals,
            ["mmsi", group_column],
            t_enter="min(t_enter)",
            t_last="max(t_last)",
            t_moored="min(t_moored)",
            n_pings="sum(n_pings)",
        ).drop(group_column)

    def read(self) -> DataFrame:
        return self.visits.read(missing_ok=True).drop("month")


class ShipState(FeedJob):
    """Maintains each ship's latest position, status and last non-null value of each measure.

    Each value is stored with its event time, so a late report never overwrites a newer value.
    """

    name = "ship_state"

    _POSITION = ("latitude", "longitude", "status")
    _MEASURES = ("sog", "cog", "draft", "length", "width")
    ping_columns = build_report_schema(*_POSITION, *_MEASURES)
    _SHOWN = struct(ping_columns, distance_to_port=DOUBLE, is_in_waiting_area=BOOLEAN)

    @property
    def ships(self) -> Table:
        """The ship state table."""
        time_fields = {f"{name}_at": TIMESTAMP for name in self._MEASURES}
        return self.table(
            "ships", struct(self._SHOWN, **time_fields, ship_bucket=INT), "ship_bucket"
        )

    def apply(
        self, new_pings: DataFrame, periods: Collection[date], batch_id: int
    ) -> None:
        table = self.ships
        rules = self.settings.rules
        bucket = ship_bucket_sql(self.settings.storage)
        table.recover()
        time_exprs = [
            f"nvl2({name}, base_date_time, NULL) AS {name}_at"
            for name in self._MEASURES
        ]
        updates = new_pings.selectExpr(*self.ping_columns.names, *time_exprs)
        ships = with_columns(new_pings.select("mmsi").distinct(), ship_bucket=bucket)
        stored = table.read_partitions(table.partitions_of(ships)).join(
            ships, "mmsi", "left_semi"
        )
        latest = summarize(
            updates.unionByName(stored.select(*updates.columns)),
            ["mmsi"],
            base_date_time="max(base_date_time)",
            **{name: f"max_by({name}, base_date_time)" for name in self._POSITION},
            **{name: f"max_by({name}, {name}_at)" for name in self._MEASURES},
            **{f"{name}_at": f"max({name}_at)" for name in self._MEASURES},
        )
        enriched = with_columns(
            latest,
            sog=null_above("sog", rules.max_speed_knots),
            distance_to_port=distance_to_port(self.settings.port),
            ship_bucket=bucket,
        )
        table.upsert(
            with_columns(enriched, is_in_waiting_area=in_waiting_area(rules)), ["mmsi"]
        )

    def read(self) -> DataFrame:
        return schemas.project(self.ships.read(missing_ok=True), self._SHOWN)
