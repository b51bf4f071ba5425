-- uses: tracked_reports
SELECT * EXCLUDE (seq)
FROM tracked_reports
WHERE latitude BETWEEN 33.5 AND 33.9 AND longitude BETWEEN -118.5 AND -118.0
QUALIFY row_number() OVER (PARTITION BY mmsi, base_date_time ORDER BY seq) = 1
