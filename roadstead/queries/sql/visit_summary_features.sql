-- uses: clean_pings
SELECT
    mmsi,
    visit_id,
    avg(sog) AS avg_sog,
    max(sog) AS max_sog,
    stddev_samp(sog) AS std_sog,
    stddev_samp(cog) AS std_cog,
    avg(acceleration) AS avg_accel,
    stddev_samp(acceleration) AS std_accel,
    avg(heading_error) AS avg_heading_error,
    min(distance_to_port) AS min_distance,
    avg(distance_to_port) AS avg_distance,
    first(distance_to_port ORDER BY base_date_time) AS first_distance,
    avg(ship_density) AS avg_density,
    max(ship_density) AS max_density,
    avg(avg_port_speed) AS avg_port_speed,
    avg(port_throughput) AS avg_throughput,
    avg(is_in_waiting_area::INTEGER) AS pct_waiting,
    avg(wind_speed_10m) AS avg_wind,
    max(wind_speed_10m) AS max_wind,
    max(wind_gusts_10m) AS max_gusts,
    coalesce(sum(precipitation), 0) AS total_precip,
    avg(wave_height) AS avg_wave,
    avg(swell_wave_height) AS avg_swell,
    count(*) AS n_pings
FROM clean_pings
WHERE delay_minutes IS NOT NULL
GROUP BY mmsi, visit_id
