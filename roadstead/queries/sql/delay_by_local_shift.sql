-- uses: labeled_visits
WITH flagged AS (
    SELECT
        delay_minutes,
        list_transform(
            [timezone('America/Los_Angeles', arrival_time), timezone('UTC', arrival_time)],
            lambda clock: [
                isodow(clock) >= 6,
                hour(clock) < 6 OR hour(clock) >= 18,
                isodow(clock) <= 5 AND hour(clock) BETWEEN 7 AND 16
            ]
        ) AS flags
    FROM labeled_visits
)
SELECT
    flags[1][1]::INTEGER AS is_weekend,
    flags[1][2]::INTEGER AS is_night_shift,
    flags[1][3]::INTEGER AS is_gate_hours,
    count(*) AS visits,
    avg(delay_minutes) AS avg_delay,
    median(delay_minutes) AS median_delay,
    count(*) FILTER (flags[1] != flags[2]) AS differs_from_utc
FROM flagged
GROUP BY ALL
