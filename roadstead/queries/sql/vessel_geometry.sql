-- uses: ping_values
SELECT
    mmsi, base_date_time, vessel_area, dimension_ratio, draft_to_length_ratio,
    CASE
        WHEN length IS NULL OR length <= 0 THEN 'Unknown'
        WHEN length < 200 THEN 'Feeder'
        WHEN length <= 294.13 THEN 'Panamax'
        WHEN length <= 366 THEN 'Neo-Panamax'
        ELSE 'ULCV'
    END AS length_class
FROM ping_values
