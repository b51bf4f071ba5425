-- uses: forecasts_in_minutes
SELECT
    run_id,
    cap_hours,
    count(*) AS forecasts,
    avg(abs(residual)) AS mae,
    sqrt(avg(residual ** 2)) AS rmse,
    median(abs(residual)) AS median_ae,
    if(min(actual) < max(actual), 1 - sum(residual ** 2) / (forecasts * var_pop(actual)), NULL) AS r2,
    if(min(actual) < max(actual), 1 - sum((actual_log - predicted_log) ** 2) / (forecasts * var_pop(actual_log)), NULL)
        AS r2_log,
    avg(abs(residual) / nullif(actual, 0)) AS mape,
    avg((actual_class = predicted_class)::INTEGER) AS category_accuracy
FROM forecasts_in_minutes
JOIN model_runs USING (run_id)
GROUP BY run_id, cap_hours
