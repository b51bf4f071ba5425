"""Aggregate clean pings into one row of model features per labeled visit."""

from __future__ import annotations

from pyspark.sql import DataFrame

from roadstead import schemas
from roadstead.frames import with_columns, summarize
from roadstead.functions.vessel import size_category
from roadstead.operators import history
from roadstead.runtime import materialize
from roadstead.settings import DEFAULTS, RETROSPECTIVE, Features

# Maps feature names to their source columns in the visit's first ping, where the names differ.
FIRST_PING_SOURCES = {
    "arrival_time": "base_date_time",
    "arrival_hour_sin": "hour_sin",
    "arrival_hour_cos": "hour_cos",
    "arrival_dow_sin": "day_of_week_sin",
    "arrival_dow_cos": "day_of_week_cos",
    "arrival_month_sin": "month_sin",
    "arrival_month_cos": "month_cos",
    "arrival_sog": "sog",
    "arrival_cog": "cog",
    "arrival_distance": "distance_to_port",
    "arrival_heading_error": "heading_error",
    "arrival_density": "ship_density",
    "arrival_port_speed": "avg_port_speed",
    "arrival_throughput": "port_throughput",
    "arrival_wind": "wind_speed_10m",
    "arrival_gusts": "wind_gusts_10m",
    "arrival_precip": "precipitation",
    "arrival_wave": "wave_height",
    "arrival_swell": "swell_wave_height",
}

_VISIT_AGGREGATES = {
    "avg_sog": "avg(sog)",
    "max_sog": "max(sog)",
    "std_sog": "stddev_samp(sog)",
    "std_cog": "stddev_samp(cog)",
    "avg_accel": "avg(acceleration)",
    "std_accel": "stddev_samp(acceleration)",
    "avg_heading_error": "avg(heading_error)",
    "min_distance": "min(distance_to_port)",
    "avg_distance": "avg(distance_to_port)",
    "first_distance": "min_by(distance_to_port, base_date_time)",
    "avg_density": "avg(ship_density)",
    "max_density": "max(ship_density)",
    "avg_port_speed": "avg(avg_port_speed)",
    "avg_throughput": "avg(port_throughput)",
    "pct_waiting": "avg(int(is_in_waiting_area))",
    "avg_wind": "avg(wind_speed_10m)",
    "max_wind": "max(wind_speed_10m)",
    "max_gusts": "max(wind_gusts_10m)",
    "total_precip": "coalesce(sum(precipitation), 0)",
    "avg_wave": "avg(wave_height)",
    "avg_swell": "avg(swell_wave_height)",
    "n_pings": "count(*)",
}

# Added to denominators to avoid division by zero when width or throughput is 0.
_EPSILON = 1e-6


def aggregate_visit_features(clean_pings: DataFrame) -> DataFrame:
    """Return the first-ping values and aggregates over all pings for each labeled visit.

    Spark prunes any columns that the caller does not use.
    """
    arrival_schema = schemas.struct(
        schemas.LABELED_VISIT, schemas.BASE_FEATURES, schemas.ARRIVAL_FEATURES
    )
    first_ping_aggs = {
        name: f"min_by({FIRST_PING_SOURCES.get(name, name)}, base_date_time)"
        for name in arrival_schema.names
        if name not in schemas.VISIT_KEY
    }
    labeled_pings = clean_pings.filter("delay_minutes IS NOT NULL")
    return summarize(
        labeled_pings, schemas.VISIT_KEY, **first_ping_aggs, **_VISIT_AGGREGATES
    )


def with_interactions(visits: DataFrame) -> DataFrame:
    """Add interaction features that tree models would need many splits to approximate."""
    return with_columns(
        visits,
        density_x_area="avg_density * vessel_area",
        sog_x_distance="avg_sog * first_distance",
        draft_width_ratio=f"try_divide(draft, width + {_EPSILON})",
        congestion_pressure=f"try_divide(avg_density, avg_throughput + {_EPSILON})",
        weather_severity="avg_wind * avg_swell",
        distance_range="first_distance - min_distance",
        size_category=size_category("vessel_area"),
    )


def to_visit_features(
    clean_pings: DataFrame, settings: Features = DEFAULTS.features
) -> DataFrame:
    """Build the feature table for the configured mode. Visits with null features are kept as is."""
    schema = schemas.VISIT_FEATURES[settings.mode]
    visit_columns = [
        name for name in schema.names if name not in schemas.HISTORY_FEATURES.names
    ]
    density_col = "avg_density" if settings.mode == RETROSPECTIVE else "arrival_density"

    visits = materialize(
        with_interactions(aggregate_visit_features(clean_pings)).selectExpr(
            *visit_columns
        )
    )
    # History features require several shuffles, so select only the columns they need.
    arrivals = visits.select(*schemas.LABELED_VISIT.names, "vessel_type", density_col)
    arrivals = history.with_arrival_counts(arrivals, settings.max_recent_arrivals)
    arrivals = history.with_ship_and_type_history(
        history.with_port_history(arrivals, density_col)
    )

    join_key = f"struct({', '.join(schemas.VISIT_KEY)}) AS visit"
    history_df = arrivals.selectExpr(
        join_key, *(name for name in schema.names if name not in visit_columns)
    )
    return schemas.project(
        visits.selectExpr(join_key, "*").join(history_df.hint("merge"), "visit"), schema
    )
