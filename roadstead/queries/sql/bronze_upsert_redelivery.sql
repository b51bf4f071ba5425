-- uses: bronze_pings, ingest_daily_csv
WITH merged AS (
    SELECT * EXCLUDE (delivered)
    FROM (
        SELECT *, false AS delivered FROM bronze_pings
        UNION ALL
        SELECT *, true FROM ingest_daily_csv
    )
    QUALIFY row_number() OVER (PARTITION BY mmsi, base_date_time ORDER BY file_date DESC, delivered DESC) = 1
),
differing AS (
    SELECT * EXCLUDE (file_date, batch) FROM merged
    EXCEPT
    SELECT * EXCLUDE (file_date, batch) FROM bronze_pings
)
SELECT
    merged.*,
    CASE
        WHEN bronze_pings.mmsi IS NULL THEN 'inserted'
        WHEN differing.mmsi IS NULL THEN 'unchanged'
        ELSE 'updated'
    END AS change
FROM merged
LEFT JOIN bronze_pings USING (mmsi, base_date_time)
LEFT JOIN differing USING (mmsi, base_date_time)
