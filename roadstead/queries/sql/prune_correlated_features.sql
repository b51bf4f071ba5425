-- uses: feature_correlations
WITH features AS (
    SELECT feature, feature_no::INTEGER AS feature_no, min(value) < max(value) AS varies
    FROM fitted_feature_values
    GROUP BY feature, feature_no
),
means AS (
    SELECT
        feature,
        feature_no,
        if(varies, (1 + coalesce(sum(abs_corr), 0)) / (1 + count(abs_corr)), NULL) AS mean_abs_corr
    FROM features
    JOIN feature_correlations ON feature IN (feature_a, feature_b)
    GROUP BY feature, feature_no, varies
),
dropped AS (
    SELECT
        CASE
            WHEN abs(a.mean_abs_corr - b.mean_abs_corr) <= 1e-12
                THEN if(a.feature_no > b.feature_no, a.feature, b.feature)
            ELSE if(a.mean_abs_corr > b.mean_abs_corr, a.feature, b.feature)
        END AS feature
    FROM feature_correlations
    JOIN means AS a ON a.feature = feature_a
    JOIN means AS b ON b.feature = feature_b
    WHERE abs_corr > 0.95
)
SELECT *, feature NOT IN (SELECT feature FROM dropped) AS kept FROM means
