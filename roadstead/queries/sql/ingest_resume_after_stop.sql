-- uses: delivered_days, ingest_daily_csv
WITH calendar AS (
    SELECT unnest(generate_series(min(file_date), max(file_date), INTERVAL 1 DAY))::DATE AS file_date
    FROM delivered_days
),
stored AS (
    SELECT file_date, count(*) AS stored_rows, count(DISTINCT mmsi) AS ships
    FROM ingest_daily_csv
    GROUP BY file_date
)
SELECT
    file_date,
    CASE WHEN files IS NULL THEN 'missing' WHEN ships IS NULL THEN 'empty' ELSE 'loaded' END AS state,
    coalesce(files, 0) AS files,
    coalesce(lines, 0) AS lines,
    coalesce(stored_rows, 0) AS stored_rows,
    coalesce(ships, 0) AS ships
FROM calendar
LEFT JOIN delivered_days USING (file_date)
LEFT JOIN stored USING (file_date)
