-- uses: gold_pings, ping_interval_stats
WITH layers AS (
    SELECT 'raw' AS layer, * FROM ais_pings
    UNION ALL BY NAME
    SELECT 'gold' AS layer, * FROM gold_pings
),
shared_rules AS (
    SELECT
        layer,
        count(*) FILTER (latitude NOT BETWEEN 33.5 AND 33.9 AND NOT isnan(latitude)) AS latitude_bounds,
        count(*) FILTER (longitude NOT BETWEEN -118.5 AND -118.0 AND NOT isnan(longitude)) AS longitude_bounds,
        count(*) FILTER (vessel_type NOT BETWEEN 70 AND 89) AS type_bounds,
        count(*) FILTER (sog > 30 AND NOT isnan(sog)) AS speed_limit,
        count(*) FILTER (mmsi IS NOT NULL AND base_date_time IS NOT NULL)
            - count(DISTINCT (mmsi, base_date_time)) FILTER (mmsi IS NOT NULL AND base_date_time IS NOT NULL)
            AS unique_key,
        greatest(1000001 - count(*), 0) AS enough_rows
    FROM layers
    GROUP BY layer
),
gold_rules AS (
    SELECT
        'gold' AS layer,
        (SELECT gaps_under_60 FROM ping_interval_stats) AS acceleration_gap,
        count(*) FILTER (time_in_zone_hours < 0) AS dwell_sign,
        count(*) FILTER (distance_to_port <= 0) AS distance_sign,
        count(*) FILTER (ship_density < 0) AS density_sign,
        count(*) FILTER (delay_minutes < 0) AS delay_sign,
        greatest(100001 - count(delay_minutes), 0) AS enough_labels
    FROM gold_pings
),
all_rules AS (
    SELECT * FROM shared_rules UNION ALL BY NAME SELECT * FROM gold_rules
)
SELECT *, violations = 0 AS passed
FROM (UNPIVOT all_rules ON COLUMNS(* EXCLUDE (layer)) INTO NAME rule VALUE violations)
