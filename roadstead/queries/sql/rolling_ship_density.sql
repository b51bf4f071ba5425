-- uses: bronze_pings
SELECT
    mmsi,
    base_date_time,
    count(DISTINCT mmsi) OVER (ORDER BY epoch(base_date_time) RANGE 3599 PRECEDING) AS ships_last_hour
FROM bronze_pings
