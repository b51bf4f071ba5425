-- uses: csv_verdicts
SELECT
    * EXCLUDE (file_name, line_no, well_formed, line, reason),
    year(file_date) || if(month(file_date) <= 6, 'H1', 'H2') AS batch
FROM csv_verdicts
WHERE reason IS NULL
