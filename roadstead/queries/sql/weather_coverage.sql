-- uses: calendar_features, hourly_weather
SELECT
    hour_key,
    count(*) AS pings,
    hourly_weather.hour_key IS NOT NULL AS has_weather_row,
    6 - list_count([wind_speed_10m, wind_gusts_10m, precipitation, weather_code, wave_height, swell_wave_height])
        ::INTEGER AS missing_measures,
    wind_speed_10m IS NULL AS wind_missing
FROM calendar_features
LEFT JOIN hourly_weather USING (hour_key)
WHERE missing_measures > 0
GROUP BY ALL
