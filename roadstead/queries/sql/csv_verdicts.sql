-- uses: csv_reports
-- Each data line with the reason why the daily load rejects it, or null if it is kept.
WITH checked AS (
    SELECT
        *,
        CASE
            WHEN file_date IS NULL THEN 'bad_file_name'
            WHEN NOT well_formed THEN 'malformed'
            WHEN mmsi IS NULL OR base_date_time IS NULL THEN 'missing_key'
            WHEN latitude IS NULL OR longitude IS NULL THEN 'missing_position'
            WHEN latitude NOT BETWEEN 33.5 AND 33.9 THEN 'outside_area'
            WHEN longitude NOT BETWEEN -118.5 AND -118.0 THEN 'outside_area'
            WHEN vessel_type IS NULL OR vessel_type NOT BETWEEN 70 AND 89 THEN 'other_vessel_type'
        END AS fault
    FROM csv_reports
)
SELECT * EXCLUDE (fault), coalesce(fault, if(row_number() OVER copies > 1, 'duplicate', NULL)) AS reason
FROM checked
WINDOW copies AS (PARTITION BY fault, file_date, mmsi, base_date_time ORDER BY file_name, line_no)
