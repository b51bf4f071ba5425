-- uses: bronze_pings, ingest_daily_csv, delivered_days
WITH afterwards AS (
    SELECT * FROM bronze_pings ANTI JOIN delivered_days USING (file_date)
    UNION ALL
    SELECT * FROM ingest_daily_csv
)
SELECT
    file_date,
    count(files) > 0 AS reloaded,
    count(bronze_pings.batch) AS rows_before,
    count(afterwards.batch) AS rows_after,
    count(afterwards.batch) FILTER (bronze_pings.batch IS NULL) AS keys_added,
    count(bronze_pings.batch) FILTER (afterwards.batch IS NULL) AS keys_removed
FROM bronze_pings
FULL JOIN afterwards USING (file_date, mmsi, base_date_time)
FULL JOIN delivered_days USING (file_date)
GROUP BY file_date
