-- uses: ping_values
SELECT mmsi, base_date_time, distance_to_port, heading_error, true_heading_error, is_in_waiting_area
FROM ping_values
