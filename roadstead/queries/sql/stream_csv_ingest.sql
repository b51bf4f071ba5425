-- uses: ingest_daily_csv
SELECT * FROM ingest_daily_csv
