-- uses: visit_delays
WITH hours AS (
    SELECT to_timestamp(3600 * unnest(generate_series(
        floor(epoch(min(t_enter)) / 3600)::BIGINT, floor(epoch(max(t_last)) / 3600)::BIGINT
    ))) AS hour_key
    FROM visit_delays
)
SELECT
    hour_key,
    count(mmsi) AS ships_present,
    count(*) FILTER (t_moored > hour_key) AS ships_waiting,
    avg(epoch(hour_key) - epoch(t_enter)) FILTER (t_moored > hour_key) / 60 AS avg_waited_minutes,
    max(epoch(hour_key) - epoch(t_enter)) FILTER (t_moored > hour_key) / 60 AS max_waited_minutes
FROM hours
LEFT JOIN visit_delays ON hour_key BETWEEN t_enter AND t_last
GROUP BY hour_key
