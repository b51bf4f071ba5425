-- uses: gold_by_batch, dwell_times
SELECT
    own.* REPLACE (
        whole.visit_id AS visit_id,
        (
            min(epoch(base_date_time)) FILTER (status = 5 OR (sog < 0.5 AND distance_to_port < 2)) OVER visit
            - min(epoch(base_date_time)) OVER visit
        ) / 60 AS delay_minutes
    )
FROM gold_by_batch AS own
JOIN dwell_times AS whole USING (mmsi, base_date_time)
WINDOW visit AS (PARTITION BY mmsi, whole.visit_id)
