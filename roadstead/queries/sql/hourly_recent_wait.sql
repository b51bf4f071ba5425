-- uses: visit_delays
WITH hours AS (
    SELECT
        to_timestamp(floor(epoch(t_moored) / 3600) * 3600) AS moored_hour,
        count(*) AS moored_visits,
        avg(delay_minutes) AS mean_delay
    FROM visit_delays
    WHERE t_moored IS NOT NULL
    GROUP BY ALL
)
SELECT *, avg(mean_delay) OVER day_before AS avg_waiting_time_last_24h
FROM hours
WINDOW day_before AS (ORDER BY epoch(moored_hour) RANGE BETWEEN 86400 PRECEDING AND 1 PRECEDING)
