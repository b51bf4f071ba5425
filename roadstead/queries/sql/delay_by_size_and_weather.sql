-- uses: clean_pings, vessel_geometry
WITH arrivals AS (
    SELECT length_class, coalesce(weather_code, -1) AS weather_code, delay_minutes
    FROM clean_pings
    JOIN vessel_geometry USING (mmsi, base_date_time)
    WHERE delay_minutes IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY mmsi, visit_id ORDER BY base_date_time) = 1
)
SELECT
    length_class,
    weather_code,
    count(*) AS visits,
    avg(delay_minutes) AS avg_delay,
    list(delay_minutes ORDER BY delay_minutes)[(visits + 1) // 2] AS p50_delay,
    list(delay_minutes ORDER BY delay_minutes)[(9 * visits + 9) // 10] AS p90_delay
FROM arrivals
GROUP BY length_class, weather_code
