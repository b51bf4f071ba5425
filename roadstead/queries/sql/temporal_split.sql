-- uses: labeled_visits
SELECT
    mmsi,
    visit_id,
    arrival_time,
    CASE
        WHEN arrival_time < TIMESTAMPTZ '2024-07-01 00:00:00+00' THEN 'train'
        WHEN arrival_time < TIMESTAMPTZ '2025-01-01 00:00:00+00' THEN 'validation'
        ELSE 'test'
    END AS split,
    split != 'test' AS in_final_fit,
    least(delay_minutes, 4320) AS actual_minutes,
    ln(1 + actual_minutes) AS target_log,
    CASE WHEN actual_minutes < 60 THEN 0 WHEN actual_minutes < 360 THEN 1 WHEN actual_minutes < 1440 THEN 2 ELSE 3 END
        AS delay_class
FROM labeled_visits
