-- uses: forecasts_in_minutes
WITH bounds AS (
    SELECT
        run_id,
        actual,
        unnest(['p10', 'p50', 'p90']) AS bound,
        unnest([0.1, 0.5, 0.9])::DOUBLE AS level,
        unnest([p10, p50, p90]) AS minutes
    FROM forecasts_in_minutes
)
SELECT
    run_id,
    bound,
    level,
    count(*) AS forecasts,
    avg((actual < minutes)::INTEGER) AS share_below,
    avg((actual <= minutes)::INTEGER) AS share_at_most,
    avg(greatest(level * (actual - minutes), (1 - level) * (minutes - actual))) AS pinball_loss
FROM bounds
WHERE minutes IS NOT NULL
GROUP BY run_id, bound, level
