-- uses: forecasts_in_minutes
SELECT
    run_id,
    count(*) AS forecasts,
    avg((actual BETWEEN p10 AND p90)::INTEGER) AS coverage,
    avg(p90 - p10) AS avg_width,
    count(*) FILTER (p10 > p90) AS crossed,
    median(abs(actual - p50)) AS p50_median_ae
FROM forecasts_in_minutes
WHERE p10 IS NOT NULL AND p50 IS NOT NULL AND p90 IS NOT NULL
GROUP BY run_id
