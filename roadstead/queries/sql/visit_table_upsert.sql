-- uses: visit_delays, bronze_pings
SELECT visits.*, max(batch) AS last_batch
FROM visit_delays AS visits
JOIN bronze_pings AS pings ON pings.mmsi = visits.mmsi AND base_date_time BETWEEN t_enter AND t_last
GROUP BY ALL
