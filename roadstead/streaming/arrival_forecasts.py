"""Forecast each ship's wait time as soon as its visit starts in the live feed."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, lit, trunc

from roadstead import schemas
from roadstead.frames import with_columns
from roadstead.functions.clock import hour_key, utc_date
from roadstead.functions.numbers import null_above
from roadstead.models.runs import MEAN
from roadstead.operators.congestion import join_hourly_metrics, with_rolling_density
from roadstead.operators.joins import LookupTable
from roadstead.operators.ping_features import (
    with_approach,
    with_calendar,
    with_geometry,
)
from roadstead.operators.visit_features import FIRST_PING_SOURCES
from roadstead.operators.visits import find_visits, filter_labeled_visits
from roadstead.plans import training
from roadstead.runtime import materialize
from roadstead.schemas import (
    BIGINT,
    DATE,
    DOUBLE,
    INT,
    PING_KEY,
    STRING,
    TIMESTAMP,
    struct,
)
from roadstead.settings import DEFAULTS, Settings
from roadstead.sources.tables import Table
from roadstead.sources.warehouse import Warehouse
from roadstead.streaming.feed import build_report_schema
from roadstead.streaming.live_tables import VisitDelays

RUN_KIND = "live"

# Only features available at the first ping: no backward fills or data from later in the hour.
LIVE_FEATURES = (
    *schemas.BASE_FEATURES.names,
    "status",
    "arrival_sog",
    "arrival_cog",
    "arrival_distance",
    "arrival_heading_error",
    "ships_last_hour",
    "arrival_wind",
    "arrival_gusts",
    "arrival_precip",
    "arrival_wave",
    "arrival_swell",
)

_ONE_HOUR_EARLIER_SQL = "timestamp_seconds(unix_seconds(base_date_time) - 3600)"


def build_live_features(
    first_pings: DataFrame,
    pings: DataFrame,
    weather: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Build ``LIVE_FEATURES`` for each first ping. ``pings`` must cover the hour up to each one.

    Shared by training and streaming inference to avoid training-serving skew.
    """
    hour_keys = array(hour_key("base_date_time"), hour_key(_ONE_HOUR_EARLIER_SQL))
    hours = LookupTable.of(
        first_pings.select(explode(hour_keys).alias("hour_key")).distinct()
    )
    ping_keys = with_columns(
        pings.select(*PING_KEY), hour_key=hour_key("base_date_time")
    )
    density = with_rolling_density(
        hours.attach_to(ping_keys, ["hour_key"], "left_semi")
    )

    arrivals = first_pings.join(density.drop("hour_key"), list(PING_KEY))
    arrivals = with_columns(
        arrivals, sog=null_above("sog", settings.rules.max_speed_knots)
    )
    arrivals = with_calendar(with_geometry(arrivals), settings.rules.calendar_zone)
    arrivals = join_hourly_metrics(with_approach(arrivals, settings), weather)
    output_columns = ("arrival_time", *LIVE_FEATURES)
    return arrivals.selectExpr(
        "mmsi",
        *(f"{FIRST_PING_SOURCES.get(name, name)} AS {name}" for name in output_columns),
    )


def _get_first_pings(
    pings: DataFrame, visits: DataFrame, start_column: str
) -> DataFrame:
    visit_starts = visits.selectExpr("mmsi", f"{start_column} AS base_date_time")
    return materialize(pings.join(visit_starts, list(PING_KEY), "left_semi"))


def train_live_model(
    warehouse: Warehouse, pings: DataFrame, settings: Settings = DEFAULTS
) -> training.TrainingResult:
    """Train and save the ``ArrivalForecasts`` model using historical pings and stored weather."""
    pings = schemas.project(pings, ArrivalForecasts.ping_columns)
    visits = filter_labeled_visits(find_visits(pings, settings), settings.rules)
    visits = materialize(schemas.project(visits, schemas.LABELED_VISIT))
    first_pings = _get_first_pings(pings, visits, "arrival_time")
    features = build_live_features(
        first_pings, pings, warehouse.weather.read(), settings
    )
    training_data = visits.join(features, ["mmsi", "arrival_time"])
    return training.train(warehouse, training_data, settings, [MEAN], kind=RUN_KIND)


class ArrivalForecasts(VisitDelays):
    """Tracks visits and forecasts each visit's wait time from its first ping.

    Forecasts are append-only. If a late ping changes a visit's start time, a new forecast is
    appended and ``read`` no longer returns the old one.
    """

    name = "arrival_forecasts"
    ping_columns = build_report_schema(
        "latitude",
        "longitude",
        "sog",
        "cog",
        "status",
        "vessel_type",
        "length",
        "width",
        "draft",
    )

    def __init__(
        self, warehouse: Warehouse, source: str, settings: Settings = DEFAULTS
    ) -> None:
        super().__init__(warehouse, source, settings)
        self.run = training.get_run_store(warehouse, RUN_KIND).latest()
        self.model = self.run.model()

    @property
    def forecasts(self) -> Table:
        """The full forecast history, with a fixed number of partitions per arrival month."""
        schema = struct(
            mmsi=BIGINT,
            arrival_time=TIMESTAMP,
            predicted_log=DOUBLE,
            predicted_minutes=DOUBLE,
            run_id=STRING,
            increment=BIGINT,
            month=DATE,
            slot=INT,
        )
        return self.table("forecasts", schema, "month", "slot")

    def apply(
        self, new_pings: DataFrame, periods: Collection[date], batch_id: int
    ) -> None:
        super().apply(new_pings, periods, batch_id)
        recent_visits = self.visits.read().filter(
            col("month") >= min(periods).isoformat()[:7]
        )
        first_pings = _get_first_pings(
            schemas.project(new_pings, self.ping_columns), recent_visits, "t_enter"
        )
        lookback_periods = self.periods_of(first_pings, utc_date(_ONE_HOUR_EARLIER_SQL))
        recent_pings = self.admitted({*lookback_periods, *periods})
        features = build_live_features(
            first_pings, recent_pings, self.warehouse.weather.read(), self.settings
        )
        predictions = with_columns(
            training.forecast({MEAN: self.model}, features),
            run_id=lit(self.run.run_id),
            month=trunc(utc_date("arrival_time"), "month"),
        )
        self.append(self.forecasts, predictions, ["mmsi", "arrival_time"], batch_id)

    def read(self) -> DataFrame:
        """Return one row per visit with its forecast and, once moored, its ``delay_minutes``."""
        visits = (
            super()
            .read()
            .selectExpr("mmsi", "t_enter AS arrival_time", "delay_minutes")
        )
        forecast_log = self.forecasts.read(missing_ok=True)
        forecasts = forecast_log.drop("run_id", "increment", "month", "slot")
        return forecasts.join(visits, ["mmsi", "arrival_time"])
