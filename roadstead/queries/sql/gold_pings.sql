-- uses: ping_values
SELECT * EXCLUDE (sog_smooth, gap_seconds, true_heading_error, t_moored, visit_dwell_hours)
FROM ping_values
