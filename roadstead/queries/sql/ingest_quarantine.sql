-- uses: csv_verdicts
SELECT file_name, line_no, reason, line FROM csv_verdicts WHERE reason IS NOT NULL
