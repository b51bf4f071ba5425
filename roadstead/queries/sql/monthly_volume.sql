-- uses: gold_pings
SELECT
    month,
    count(*) AS pings,
    count(DISTINCT mmsi) AS ships,
    count(DISTINCT timezone('UTC', base_date_time)::DATE) AS days,
    avg(sog) AS avg_sog
FROM gold_pings
GROUP BY month
