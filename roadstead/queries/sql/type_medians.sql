-- uses: bronze_pings
SELECT
    vessel_type,
    count(*) AS pings,
    quantile_disc(draft, 0.5) AS median_draft,
    quantile_disc(length, 0.5) AS median_length,
    quantile_disc(width, 0.5) FILTER (length IS NOT NULL) AS median_width
FROM bronze_pings
GROUP BY vessel_type
