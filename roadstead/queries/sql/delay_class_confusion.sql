-- uses: forecasts_in_minutes
SELECT
    run_id,
    actual_class,
    predicted_class,
    count(*) AS forecasts,
    count(*) / sum(count(*)) OVER (PARTITION BY run_id, actual_class) AS share_of_actual
FROM forecasts_in_minutes
GROUP BY run_id, actual_class, predicted_class
