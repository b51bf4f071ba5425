-- uses: gold_pings, hourly_recent_wait
SELECT mmsi, base_date_time, visit_id, delay_minutes, hour_key, avg_waiting_time_last_24h
FROM gold_pings
LEFT JOIN hourly_recent_wait ON moored_hour = hour_key
