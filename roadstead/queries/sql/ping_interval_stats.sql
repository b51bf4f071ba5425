-- uses: ping_acceleration
WITH gaps AS (
    SELECT (epoch(base_date_time) - lag(epoch(base_date_time)) OVER track)::BIGINT AS gap
    FROM ping_acceleration
    WHERE acceleration IS NOT NULL
    WINDOW track AS (PARTITION BY mmsi ORDER BY base_date_time)
)
SELECT
    count(*) AS pings,
    min(gap) AS min_gap,
    max(gap) AS max_gap,
    avg(gap) AS avg_gap,
    count(*) FILTER (gap < 60) AS gaps_under_60,
    count(*) FILTER (gap >= 60) AS gaps_from_60
FROM gaps
