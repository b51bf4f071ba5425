-- uses: scoped_gold
SELECT
    * EXCLUDE (scope, sog_smooth, gap_seconds, true_heading_error, t_moored, visit_dwell_hours),
    scope AS batch
FROM scoped_gold
WHERE scope IS NOT NULL
