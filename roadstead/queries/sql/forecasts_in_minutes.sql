WITH converted AS (
    SELECT DISTINCT
        forecast_id,
        run_id,
        least(observed_minutes, 60.0::DOUBLE * cap_hours) AS actual,
        ln(1 + actual) AS actual_log,
        greatest(exp(point_log) - 1, 0) AS predicted,
        point_log AS predicted_log,
        if(isfinite(p10_log), greatest(exp(p10_log) - 1, 0), NULL) AS p10,
        if(isfinite(p50_log), greatest(exp(p50_log) - 1, 0), NULL) AS p50,
        if(isfinite(p90_log), greatest(exp(p90_log) - 1, 0), NULL) AS p90
    FROM forecast_log
    JOIN model_runs USING (run_id)
    WHERE isfinite(observed_minutes) AND observed_minutes >= 0 AND isfinite(point_log) AND cap_hours > 0
)
SELECT
    *,
    actual - predicted AS residual,
    CASE WHEN actual < 60 THEN 0 WHEN actual < 360 THEN 1 WHEN actual < 1440 THEN 2 ELSE 3 END AS actual_class,
    CASE WHEN predicted < 60 THEN 0 WHEN predicted < 360 THEN 1 WHEN predicted < 1440 THEN 2 ELSE 3 END
        AS predicted_class
FROM converted
