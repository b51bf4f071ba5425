-- uses: clean_pings
SELECT
    mmsi, visit_id, base_date_time AS arrival_time, delay_minutes,
    draft, length, width, vessel_type, vessel_area, dimension_ratio, draft_to_length_ratio,
    hour_sin AS arrival_hour_sin,
    hour_cos AS arrival_hour_cos,
    day_of_week_sin AS arrival_dow_sin,
    day_of_week_cos AS arrival_dow_cos,
    month_sin AS arrival_month_sin,
    month_cos AS arrival_month_cos,
    is_weekend, is_night_shift, is_gate_hours,
    sog AS arrival_sog,
    cog AS arrival_cog,
    distance_to_port AS arrival_distance,
    heading_error AS arrival_heading_error,
    ship_density AS arrival_density,
    avg_port_speed AS arrival_port_speed,
    port_throughput AS arrival_throughput,
    wind_speed_10m AS arrival_wind,
    wind_gusts_10m AS arrival_gusts,
    precipitation AS arrival_precip,
    wave_height AS arrival_wave,
    swell_wave_height AS arrival_swell
FROM clean_pings
WHERE delay_minutes IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY mmsi, visit_id ORDER BY base_date_time) = 1
