-- uses: gold_pings
SELECT mmsi, base_date_time, latitude, longitude, visit_id
FROM gold_pings
QUALIFY status = 5 AND lag(status) OVER (PARTITION BY mmsi ORDER BY base_date_time) != 5
