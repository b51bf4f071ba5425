-- uses: labeled_visits
WITH counted AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY arrival_time ORDER BY mmsi, visit_id) - 1 AS tied_earlier,
        tied_earlier + count(*) OVER (by_time RANGE BETWEEN 86400 PRECEDING AND 1 PRECEDING) AS all_arrivals_24h,
        tied_earlier + count(*) OVER (by_time RANGE BETWEEN 172800 PRECEDING AND 1 PRECEDING) AS all_arrivals_48h
    FROM labeled_visits
    WINDOW by_time AS (ORDER BY epoch(arrival_time))
)
SELECT
    mmsi,
    visit_id,
    arrival_time,
    least(all_arrivals_24h, 199)::INTEGER AS arrivals_24h,
    least(all_arrivals_48h, 199)::INTEGER AS arrivals_48h,
    all_arrivals_24h,
    all_arrivals_48h
FROM counted
