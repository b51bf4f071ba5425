WITH keys AS (
    SELECT count(*) AS copies, count(DISTINCT seq) AS receipts
    FROM ais_pings
    WHERE mmsi IS NOT NULL AND base_date_time IS NOT NULL
    GROUP BY mmsi, base_date_time
)
SELECT
    (SELECT count(*) FROM ais_pings) AS total_rows,
    (SELECT count(*) FROM ais_pings WHERE mmsi IS NULL OR base_date_time IS NULL) AS keyless_rows,
    count(*) AS distinct_keys,
    coalesce(sum(copies - 1), 0)::BIGINT AS duplicate_rows,
    coalesce(sum(copies - receipts), 0)::BIGINT AS reloaded_rows,
    count(*) FILTER (copies > 1) AS repeated_keys,
    coalesce(max(copies), 0) AS max_copies
FROM keys
