-- uses: gold_with_weather
SELECT
    mmsi, base_date_time, distance_to_port, hour_key,
    wind_speed_10m, wind_gusts_10m, precipitation, weather_code, wave_height, swell_wave_height
FROM gold_with_weather
