-- uses: visit_delays
SELECT
    CASE
        WHEN delay_minutes = 0 THEN '0: Immediate'
        WHEN delay_minutes <= 60 THEN '1: < 1 hour'
        WHEN delay_minutes <= 360 THEN '2: 1-6 hours'
        WHEN delay_minutes <= 1440 THEN '3: 6-24 hours'
        ELSE '4: > 24 hours'
    END AS category,
    count(*) AS visits
FROM visit_delays
WHERE delay_minutes IS NOT NULL
GROUP BY category
