-- uses: bronze_pings, port_approach_features
WITH latest AS (
    SELECT
        mmsi, base_date_time, latitude, longitude, status,
        if(last_value(sog IGNORE NULLS) OVER past <= 30, last_value(sog IGNORE NULLS) OVER past, NULL) AS sog,
        last_value(cog IGNORE NULLS) OVER past AS cog,
        last_value(draft IGNORE NULLS) OVER past AS draft,
        last_value(length IGNORE NULLS) OVER past AS length,
        last_value(width IGNORE NULLS) OVER past AS width
    FROM bronze_pings
    WINDOW past AS (PARTITION BY mmsi ORDER BY base_date_time)
    QUALIFY base_date_time = max(base_date_time) OVER (PARTITION BY mmsi)
)
SELECT
    latest.*,
    distance_to_port,
    sog < 0.5 AND distance_to_port > 3 AND distance_to_port < 20 AND status = 1 AS is_in_waiting_area
FROM latest
JOIN port_approach_features USING (mmsi, base_date_time)
