-- uses: labeled_visits
WITH moorings AS (
    SELECT
        t_moored AS known_after,
        row_number() OVER ended AS known_visits,
        avg(delay_minutes) OVER (ended ROWS 4 PRECEDING) AS known_delay_5,
        avg(delay_minutes) OVER (ended ROWS 9 PRECEDING) AS known_delay_10,
        avg(delay_minutes) OVER (ended ROWS 19 PRECEDING) AS known_delay_20
    FROM labeled_visits
    WINDOW ended AS (ORDER BY t_moored, mmsi, visit_id)
    QUALIFY t_moored IS DISTINCT FROM lead(t_moored) OVER ended
)
SELECT mmsi, visit_id, arrival_time, coalesce(known_visits, 0) AS known_visits, COLUMNS('^known_delay')
FROM labeled_visits
ASOF LEFT JOIN moorings ON arrival_time > known_after
