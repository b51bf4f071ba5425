-- uses: ping_values
SELECT mmsi, base_date_time, visit_id, time_in_zone_hours AS ship_dwell_hours, visit_dwell_hours
FROM ping_values
