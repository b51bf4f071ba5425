-- uses: fitted_feature_values
WITH pairs AS (
    SELECT
        a.feature AS feature_a,
        b.feature AS feature_b,
        if(b.value IS NULL, NULL, a.value) AS x,
        if(a.value IS NULL, NULL, b.value) AS y
    FROM fitted_feature_values AS a
    JOIN fitted_feature_values AS b USING (mmsi, visit_id)
    WHERE a.feature < b.feature
)
SELECT
    feature_a,
    feature_b,
    count(x) AS n_visits,
    if(min(x) < max(x) AND min(y) < max(y), abs(corr(x, y)), NULL) AS abs_corr
FROM pairs
GROUP BY feature_a, feature_b
