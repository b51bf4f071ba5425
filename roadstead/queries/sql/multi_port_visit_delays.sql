-- uses: tracked_reports
WITH pings AS (
    SELECT *
    FROM tracked_reports
    JOIN port_areas ON latitude BETWEEN min_lat AND max_lat AND longitude BETWEEN min_lon AND max_lon
    WHERE NOT list_contains([port_lat, port_lon, min_lat, max_lat, min_lon, max_lon], 'NaN'::DOUBLE)
    QUALIFY row_number() OVER (PARTITION BY port_id, mmsi, base_date_time ORDER BY seq) = 1
),
tracked AS (
    SELECT
        *,
        coalesce(
            last_value(sog IGNORE NULLS) OVER track,
            first_value(sog IGNORE NULLS) OVER (track ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING),
            0
        ) AS speed,
        2 * 6371 * asin(sqrt(
            sin(radians(latitude - port_lat) / 2) ** 2
            + cos(radians(latitude)) * cos(radians(port_lat)) * sin(radians(longitude - port_lon) / 2) ** 2
        )) AS distance,
        epoch(base_date_time) - lag(epoch(base_date_time)) OVER track AS gap
    FROM pings
    WINDOW track AS (PARTITION BY port_id, mmsi ORDER BY base_date_time)
),
numbered AS (
    SELECT *, 1 + count(*) FILTER (gap > 86400) OVER (PARTITION BY port_id, mmsi ORDER BY base_date_time) AS visit_id
    FROM tracked
)
SELECT
    port_id,
    mmsi,
    visit_id,
    min(base_date_time) AS t_enter,
    max(base_date_time) AS t_last,
    min(base_date_time) FILTER (status = 5 OR (speed < 0.5 AND distance < 2)) AS t_moored,
    count(*) AS n_pings,
    (epoch(t_moored) - epoch(t_enter)) / 60 AS delay_minutes
FROM numbered
GROUP BY port_id, mmsi, visit_id
