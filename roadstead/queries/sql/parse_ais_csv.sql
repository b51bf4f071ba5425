-- uses: csv_reports
SELECT * EXCLUDE (file_date, well_formed, line) FROM csv_reports WHERE well_formed
