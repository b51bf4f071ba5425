-- uses: labeled_visits
SELECT
    mmsi,
    visit_id,
    arrival_time,
    vessel_type,
    avg(delay_minutes) OVER (
        PARTITION BY vessel_type ORDER BY arrival_time, mmsi, visit_id ROWS BETWEEN 50 PRECEDING AND 1 PRECEDING
    ) AS vessel_type_avg_delay,
    lag(delay_minutes) OVER (PARTITION BY mmsi ORDER BY visit_id) AS prev_ship_delay
FROM labeled_visits
