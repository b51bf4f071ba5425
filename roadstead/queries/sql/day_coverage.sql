-- uses: bronze_pings
WITH dated AS (
    SELECT mmsi, timezone('UTC', base_date_time)::DATE AS ping_date FROM bronze_pings
),
calendar AS (
    SELECT unnest(generate_series(min(ping_date), max(ping_date), INTERVAL 1 DAY))::DATE AS ping_date FROM dated
)
SELECT ping_date, count(mmsi) AS pings, count(DISTINCT mmsi) AS ships, pings = 0 AS is_missing
FROM calendar
LEFT JOIN dated USING (ping_date)
GROUP BY ping_date
