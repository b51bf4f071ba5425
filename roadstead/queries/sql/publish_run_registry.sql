-- uses: regression_metrics, interval_metrics
SELECT
    run_id,
    'run_' || strftime(timezone('UTC', started_at), '%Y%m%d_%H%M') AS run_tag,
    strategy,
    model_runs.cap_hours,
    params.*,
    coalesce(regression_metrics.forecasts, 0) AS forecasts,
    mae,
    r2,
    coverage,
    mae IS NOT NULL AND row_number() OVER (ORDER BY mae IS NULL, started_at DESC, run_id DESC) = 1 AS is_latest
FROM model_runs
LEFT JOIN regression_metrics USING (run_id)
LEFT JOIN interval_metrics USING (run_id)
