-- uses: regression_metrics
WITH entrants AS (
    SELECT run_id, experiment, strategy, cap_hours, r2, r2_log, mae, median_ae, category_accuracy
    FROM regression_metrics
    JOIN model_runs USING (run_id, cap_hours)
    WHERE experiment IS NOT NULL
),
baselines AS (
    SELECT experiment, first(r2 ORDER BY run_id) AS baseline_r2
    FROM entrants
    WHERE strategy = 'baseline'
    GROUP BY experiment
)
SELECT
    entrants.*,
    r2 - baseline_r2 AS r2_gain,
    r2 IS NOT NULL AND row_number() OVER (PARTITION BY experiment ORDER BY r2 DESC NULLS LAST, run_id) = 1 AS is_best
FROM entrants
LEFT JOIN baselines USING (experiment)
