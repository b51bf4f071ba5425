-- uses: visit_delays, dwell_times
SELECT
    mmsi,
    visit_id,
    count(*) OVER (PARTITION BY mmsi) AS ship_visits,
    t_enter,
    ship_dwell_hours AS first_dwell_before,
    visit_dwell_hours AS first_dwell_after
FROM visit_delays
JOIN dwell_times USING (mmsi, visit_id)
WHERE base_date_time = t_enter
QUALIFY ship_visits > 2 AND visit_id <= 3
