-- uses: visit_arrival_features, visit_summary_features
SELECT
    mmsi,
    visit_id,
    arrival_time,
    avg(delay_minutes) OVER last_5 AS rolling_delay_5,
    avg(delay_minutes) OVER last_10 AS rolling_delay_10,
    avg(delay_minutes) OVER last_20 AS rolling_delay_20,
    if(count(*) OVER last_10 >= 3, stddev_samp(delay_minutes) OVER last_10, NULL) AS rolling_delay_std_10,
    avg(avg_density) OVER last_5 AS recent_density_trend
FROM visit_arrival_features
JOIN visit_summary_features USING (mmsi, visit_id)
WINDOW
    last_5 AS (ORDER BY arrival_time, mmsi, visit_id ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING),
    last_10 AS (ORDER BY arrival_time, mmsi, visit_id ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING),
    last_20 AS (ORDER BY arrival_time, mmsi, visit_id ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)
