-- uses: bronze_pings
SELECT
    to_timestamp(floor(epoch(base_date_time) / 3600) * 3600) AS hour_key,
    count(*) AS pings,
    count(DISTINCT mmsi) AS ship_density,
    count(DISTINCT mmsi) FILTER (status = 1) AS ships_at_anchor,
    count(DISTINCT mmsi) FILTER (status = 5) AS ships_moored,
    avg(sog) FILTER (sog <= 30) AS avg_reported_speed
FROM bronze_pings
GROUP BY hour_key
