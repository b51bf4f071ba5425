"""Explicit schemas for all input and stored datasets. Schema inference is never used."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from roadstead.errors import ValidationError
from roadstead.settings import PROSPECTIVE, RETROSPECTIVE

BIGINT = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
STRING = StringType()
TIMESTAMP = TimestampType()


def struct(*bases: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``bases`` followed by ``columns``."""
    base_fields = [field for base in bases for field in base]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in columns.items()]
    )


def project(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the columns of ``schema`` in order, raising on missing columns or type mismatches."""
    actual_types = {field.name: field.dataType.simpleString() for field in df.schema}
    mismatches = [
        f"{field.name} should be {field.dataType.simpleString()} "
        f"but is {actual_types.get(field.name, 'absent')}"
        for field in schema
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise ValidationError("; ".join(mismatches))
    return df.selectExpr(*schema.names)


PING_KEY = ("mmsi", "base_date_time")
VISIT_KEY = ("mmsi", "visit_id")

REPORT = struct(
    mmsi=BIGINT,
    base_date_time=TIMESTAMP,
    latitude=DOUBLE,
    longitude=DOUBLE,
    sog=DOUBLE,
    cog=DOUBLE,
    heading=DOUBLE,
    vessel_name=STRING,
    imo=STRING,
    call_sign=STRING,
    vessel_type=INT,
    status=INT,
    length=DOUBLE,
    width=DOUBLE,
    draft=DOUBLE,
    cargo=INT,
    transceiver=STRING,
)
BRONZE = struct(REPORT, file_date=DATE, batch=STRING)
FEED = struct(struct(seq=BIGINT), BRONZE)
SILVER = struct(
    REPORT,
    draft_imputed_flag=INT,
    length_imputed_flag=INT,
    width_imputed_flag=INT,
    sog_imputed_flag=INT,
    cog_imputed_flag=INT,
)
GEOMETRY = struct(
    vessel_area=DOUBLE, dimension_ratio=DOUBLE, draft_to_length_ratio=DOUBLE
)
SHIFT_FLAGS = struct(is_weekend=INT, is_night_shift=INT, is_gate_hours=INT)
CALENDAR = struct(
    struct(hour=INT, day_of_week=INT, month=INT),
    struct(hour_sin=DOUBLE, hour_cos=DOUBLE),
    struct(day_of_week_sin=DOUBLE, day_of_week_cos=DOUBLE),
    struct(month_sin=DOUBLE, month_cos=DOUBLE),
    SHIFT_FLAGS,
)
GOLD = struct(
    SILVER,
    GEOMETRY,
    CALENDAR,
    distance_to_port=DOUBLE,
    is_in_waiting_area=BOOLEAN,
    heading_error=DOUBLE,
    acceleration=DOUBLE,
    time_in_zone_hours=DOUBLE,
    hour_key=TIMESTAMP,
    ship_density=BIGINT,
    avg_port_speed=DOUBLE,
    port_throughput=BIGINT,
    visit_id=BIGINT,
    delay_minutes=DOUBLE,
)

WEATHER_MEASURES = struct(
    wind_speed_10m=DOUBLE, wind_gusts_10m=DOUBLE, precipitation=DOUBLE, weather_code=INT
)
MARINE_MEASURES = struct(wave_height=DOUBLE, swell_wave_height=DOUBLE)
HOURLY_MEASURES = struct(WEATHER_MEASURES, MARINE_MEASURES)
HOURLY_WEATHER = struct(struct(hour_key=TIMESTAMP), HOURLY_MEASURES)
MERGED = struct(GOLD, HOURLY_MEASURES)
CLEAN = StructType([field for field in MERGED if field.name != "cargo"])

VISIT_TIMES = struct(
    t_enter=TIMESTAMP,
    t_last=TIMESTAMP,
    t_moored=TIMESTAMP,
    n_pings=BIGINT,
    delay_minutes=DOUBLE,
)
VISITS = struct(struct(mmsi=BIGINT, visit_id=BIGINT), VISIT_TIMES)

LABELED_VISIT = struct(
    mmsi=BIGINT, visit_id=BIGINT, arrival_time=TIMESTAMP, delay_minutes=DOUBLE
)
BASE_FEATURES = struct(
    struct(draft=DOUBLE, length=DOUBLE, width=DOUBLE, vessel_type=INT),
    GEOMETRY,
    struct(arrival_hour_sin=DOUBLE, arrival_hour_cos=DOUBLE),
    struct(arrival_dow_sin=DOUBLE, arrival_dow_cos=DOUBLE),
    struct(arrival_month_sin=DOUBLE, arrival_month_cos=DOUBLE),
    SHIFT_FLAGS,
)
ARRIVAL_FEATURES = struct(
    arrival_sog=DOUBLE,
    arrival_cog=DOUBLE,
    arrival_distance=DOUBLE,
    arrival_heading_error=DOUBLE,
    arrival_density=BIGINT,
    arrival_port_speed=DOUBLE,
    arrival_throughput=BIGINT,
    arrival_wind=DOUBLE,
    arrival_gusts=DOUBLE,
    arrival_precip=DOUBLE,
    arrival_wave=DOUBLE,
    arrival_swell=DOUBLE,
)
SUMMARY_FEATURES = struct(
    avg_sog=DOUBLE,
    max_sog=DOUBLE,
    std_sog=DOUBLE,
    std_cog=DOUBLE,
    avg_accel=DOUBLE,
    std_accel=DOUBLE,
    avg_heading_error=DOUBLE,
    min_distance=DOUBLE,
    avg_distance=DOUBLE,
    first_distance=DOUBLE,
    avg_density=DOUBLE,
    max_density=BIGINT,
    avg_port_speed=DOUBLE,
    avg_throughput=DOUBLE,
    pct_waiting=DOUBLE,
    avg_wind=DOUBLE,
    max_wind=DOUBLE,
    max_gusts=DOUBLE,
    total_precip=DOUBLE,
    avg_wave=DOUBLE,
    avg_swell=DOUBLE,
    n_pings=BIGINT,
)
INTERACTION_FEATURES = struct(
    density_x_area=DOUBLE,
    sog_x_distance=DOUBLE,
    draft_width_ratio=DOUBLE,
    congestion_pressure=DOUBLE,
    weather_severity=DOUBLE,
    distance_range=DOUBLE,
    size_category=INT,
)
HISTORY_FEATURES = struct(
    rolling_delay_5=DOUBLE,
    rolling_delay_10=DOUBLE,
    rolling_delay_20=DOUBLE,
    arrivals_24h=INT,
    arrivals_48h=INT,
    recent_density_trend=DOUBLE,
    vessel_type_avg_delay=DOUBLE,
    prev_ship_delay=DOUBLE,
    rolling_delay_std_10=DOUBLE,
)
VISIT_FEATURES = {
    RETROSPECTIVE: struct(
        LABELED_VISIT,
        BASE_FEATURES,
        SUMMARY_FEATURES,
        INTERACTION_FEATURES,
        HISTORY_FEATURES,
    ),
    PROSPECTIVE: struct(
        LABELED_VISIT,
        BASE_FEATURES,
        ARRIVAL_FEATURES,
        struct(draft_width_ratio=DOUBLE, size_category=INT),
        HISTORY_FEATURES,
    ),
}
POINT_FORECASTS = struct(
    mmsi=BIGINT,
    visit_id=BIGINT,
    arrival_time=TIMESTAMP,
    split=STRING,
    actual_minutes=DOUBLE,
    predicted_log=DOUBLE,
    predicted_minutes=DOUBLE,
)

CSV_LINES = struct(file_name=STRING, line_no=BIGINT, line=STRING)
QUARANTINE = struct(file_name=STRING, line_no=BIGINT, reason=STRING, line=STRING)
RESPONSES = struct(response_id=BIGINT, fetched_at=TIMESTAMP, body=STRING)
PORT_AREAS = struct(
    port_id=BIGINT,
    port_name=STRING,
    port_lat=DOUBLE,
    port_lon=DOUBLE,
    min_lat=DOUBLE,
    max_lat=DOUBLE,
    min_lon=DOUBLE,
    max_lon=DOUBLE,
)
RUN_PARAMS = struct(
    max_depth=INT,
    learning_rate=DOUBLE,
    num_leaves=INT,
    min_child_samples=INT,
    subsample=DOUBLE,
    colsample_bytree=DOUBLE,
    reg_alpha=DOUBLE,
    reg_lambda=DOUBLE,
)
MODEL_RUNS = struct(
    run_id=BIGINT,
    started_at=TIMESTAMP,
    experiment=STRING,
    strategy=STRING,
    cap_hours=INT,
    params=RUN_PARAMS,
)
FORECAST_LOG = struct(
    forecast_id=BIGINT,
    run_id=BIGINT,
    mmsi=BIGINT,
    arrival_time=TIMESTAMP,
    observed_minutes=DOUBLE,
    point_log=DOUBLE,
    p10_log=DOUBLE,
    p50_log=DOUBLE,
    p90_log=DOUBLE,
)
