-- uses: gold_pings
SELECT day_of_week IN (1, 7) AS is_weekend, count(*) AS pings, avg(ship_density) AS avg_density, avg(sog) AS avg_sog
FROM gold_pings
GROUP BY ALL
