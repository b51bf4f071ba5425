-- uses: gold_pings, clean_pings
SELECT
    count(*) AS pings,
    count(*) FILTER (abs(gold.acceleration) > 10 + 1e-9) AS clipped_rows,
    count(*) FILTER (gold.delay_minutes > 43200) AS unlabeled_rows,
    count(DISTINCT (mmsi, visit_id)) FILTER (gold.delay_minutes > 43200) AS unlabeled_visits,
    count(clean.delay_minutes) AS labeled_rows,
    count(DISTINCT (mmsi, visit_id)) FILTER (clean.delay_minutes IS NOT NULL) AS labeled_visits,
    min(clean.sog) AS min_sog,
    max(clean.sog) AS max_sog,
    min(clean.acceleration) AS min_acceleration,
    max(clean.acceleration) AS max_acceleration,
    min(clean.time_in_zone_hours) AS min_dwell,
    max(clean.time_in_zone_hours) AS max_dwell,
    min(clean.delay_minutes) AS min_delay,
    max(clean.delay_minutes) AS max_delay
FROM gold_pings AS gold
JOIN clean_pings AS clean USING (mmsi, base_date_time, visit_id)
