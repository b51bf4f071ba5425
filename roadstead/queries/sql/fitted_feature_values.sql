-- uses: visit_features_retrospective
-- One row per feature of each train and validation visit, nulls included.
WITH documents AS (
    SELECT mmsi, visit_id, to_json(visits) AS document
    FROM visit_features_retrospective AS visits
    WHERE arrival_time < TIMESTAMPTZ '2025-01-01 00:00:00+00'
),
cells AS (
    SELECT
        mmsi,
        visit_id,
        unnest(json_keys(document)) AS feature,
        generate_subscripts(json_keys(document), 1) - 4 AS feature_no,
        TRY_CAST(unnest(document ->> '$.*') AS DOUBLE) AS value
    FROM documents
)
SELECT * FROM cells WHERE feature_no > 0
