-- uses: ping_values
SELECT
    mmsi,
    visit_id,
    min(base_date_time) AS t_enter,
    max(base_date_time) AS t_last,
    t_moored,
    count(*) AS n_pings,
    delay_minutes
FROM ping_values
GROUP BY ALL
