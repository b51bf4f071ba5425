-- uses: ping_values
SELECT mmsi, base_date_time, sog_smooth, gap_seconds, acceleration FROM ping_values
