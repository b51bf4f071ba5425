-- uses: gold_with_weather, dwell_times
SELECT
    merged.* EXCLUDE (cargo) REPLACE (
        if(abs(acceleration) > 10, 10 * sign(acceleration), acceleration) AS acceleration,
        visit_dwell_hours AS time_in_zone_hours,
        if(delay_minutes > 43200, NULL, delay_minutes) AS delay_minutes
    )
FROM gold_with_weather AS merged
JOIN dwell_times USING (mmsi, base_date_time)
