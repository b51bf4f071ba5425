-- uses: gold_pings
SELECT
    timezone('UTC', base_date_time)::DATE AS ping_date,
    count(*) AS pings,
    count(DISTINCT mmsi) AS ships,
    avg(sog) AS avg_sog,
    avg(ship_density) AS avg_density
FROM gold_pings
GROUP BY ping_date
