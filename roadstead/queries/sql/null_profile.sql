-- uses: gold_with_weather
WITH counts AS (
    SELECT count(*) AS total, count(COLUMNS(*)) FROM gold_with_weather
)
SELECT
    column_name,
    total - present AS null_count,
    100 * null_count / nullif(total, 0) AS null_pct,
    CASE WHEN null_pct < 1 THEN 'good' WHEN null_pct < 5 THEN 'warn' WHEN null_pct >= 5 THEN 'bad' END AS grade
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (total)) INTO NAME column_name VALUE present)
