-- uses: gold_by_batch, visit_delays
WITH cut AS (
    SELECT
        batch, mmsi, visit_id,
        min(base_date_time) AS first_time,
        max(base_date_time) AS last_time,
        count(*) AS n_pings
    FROM gold_by_batch
    GROUP BY ALL
)
SELECT
    cut.*,
    whole.visit_id AS stitched_visit_id,
    count(*) OVER (PARTITION BY whole.mmsi, whole.visit_id) AS pieces,
    t_enter
FROM cut
JOIN visit_delays AS whole ON whole.mmsi = cut.mmsi AND first_time BETWEEN t_enter AND t_last
