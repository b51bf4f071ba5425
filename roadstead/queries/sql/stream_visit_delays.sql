-- uses: bronze_pings, gold_pings
SELECT
    mmsi,
    min(base_date_time) AS t_enter,
    max(base_date_time) AS t_last,
    min(base_date_time) FILTER (own.status = 5 OR (own.sog < 0.5 AND distance_to_port < 2)) AS t_moored,
    count(*) AS n_pings,
    (epoch(t_moored) - epoch(t_enter)) / 60 AS delay_minutes
FROM bronze_pings AS own
JOIN gold_pings USING (mmsi, base_date_time)
GROUP BY mmsi, visit_id
