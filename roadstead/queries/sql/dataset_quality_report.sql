-- uses: gold_with_weather
WITH totals AS (
    SELECT
        count(*) AS total_rows,
        54 AS total_columns,
        min(base_date_time) AS first_time,
        max(base_date_time) AS last_time,
        count(DISTINCT mmsi) AS ships,
        count(DISTINCT (mmsi, visit_id)) AS visits,
        count(delay_minutes) AS labeled_rows,
        count(DISTINCT (mmsi, visit_id)) FILTER (delay_minutes IS NOT NULL) AS labeled_visits,
        list(delay_minutes ORDER BY delay_minutes NULLS LAST) AS delays,
        count(*) FILTER (sog < 0.5) AS stationary
    FROM gold_with_weather
)
SELECT
    * EXCLUDE (delays, stationary),
    100 * labeled_rows / nullif(total_rows, 0) AS labeled_pct,
    delays[1 + ((labeled_rows - 1) * 25 + 50) // 100] AS delay_p25,
    delays[1 + ((labeled_rows - 1) * 50 + 50) // 100] AS delay_p50,
    delays[1 + ((labeled_rows - 1) * 75 + 50) // 100] AS delay_p75,
    delays[1 + ((labeled_rows - 1) * 90 + 50) // 100] AS delay_p90,
    delays[1 + ((labeled_rows - 1) * 99 + 50) // 100] AS delay_p99,
    stationary AS stationary_rows,
    100 * stationary / nullif(total_rows, 0) AS stationary_pct
FROM totals
