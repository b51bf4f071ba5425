-- uses: gold_with_weather
WITH cells AS (
    SELECT
        unnest(['delay_minutes', 'ship_density', 'port_throughput', 'sog', 'distance_to_port', 'wind_speed_10m'])
            AS column_name,
        unnest([delay_minutes, ship_density, port_throughput, sog, distance_to_port, wind_speed_10m]) AS value
    FROM gold_with_weather
)
SELECT
    column_name,
    count(value) AS value_count,
    count(*) - count(value) AS null_count,
    avg(value) AS mean,
    stddev_samp(value) AS stddev,
    min(value) AS min_value,
    list(value ORDER BY value NULLS LAST)[1 + ((value_count - 1) * 25 + 50) // 100] AS q25,
    list(value ORDER BY value NULLS LAST)[1 + ((value_count - 1) * 50 + 50) // 100] AS q50,
    list(value ORDER BY value NULLS LAST)[1 + ((value_count - 1) * 75 + 50) // 100] AS q75,
    max(value) AS max_value
FROM cells
GROUP BY column_name
