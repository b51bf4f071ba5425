-- uses: bronze_pings
-- Every value derived per ping: once over the whole history (a null scope) and once per batch.
WITH scoped AS (
    SELECT *, unnest([NULL, batch]) AS scope FROM bronze_pings
),
filled AS (
    SELECT
        * REPLACE (
            coalesce(last_value(sog IGNORE NULLS) OVER past, first_value(sog IGNORE NULLS) OVER future, 0) AS sog,
            coalesce(last_value(cog IGNORE NULLS) OVER past, first_value(cog IGNORE NULLS) OVER future, 0) AS cog,
            coalesce(
                last_value(length IGNORE NULLS) OVER past,
                first_value(length IGNORE NULLS) OVER future,
                quantile_disc(length, 0.5) OVER same_type
            ) AS length,
            coalesce(
                last_value(width IGNORE NULLS) OVER past,
                first_value(width IGNORE NULLS) OVER future,
                quantile_disc(width, 0.5) FILTER (length IS NOT NULL) OVER same_type
            ) AS width,
            coalesce(
                last_value(draft IGNORE NULLS) OVER past,
                first_value(draft IGNORE NULLS) OVER future,
                quantile_disc(draft, 0.5) OVER same_type
            ) AS draft
        ),
        (draft IS NULL)::INTEGER AS draft_imputed_flag,
        (length IS NULL)::INTEGER AS length_imputed_flag,
        (width IS NULL)::INTEGER AS width_imputed_flag,
        (sog IS NULL)::INTEGER AS sog_imputed_flag,
        (cog IS NULL)::INTEGER AS cog_imputed_flag
    FROM scoped
    WINDOW
        past AS (PARTITION BY scope, mmsi ORDER BY base_date_time),
        future AS (
            PARTITION BY scope, mmsi ORDER BY base_date_time ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING
        ),
        same_type AS (PARTITION BY scope, vessel_type)
),
silver AS (
    SELECT
        * EXCLUDE (file_date, batch) REPLACE (if(sog <= 30, sog, NULL) AS sog),
        timezone('UTC', base_date_time) AS utc,
        radians(latitude) AS here,
        radians(33.72) AS port,
        radians(longitude + 118.26) AS across
    FROM filled
),
described AS (
    SELECT
        * EXCLUDE (utc, here, port, across),
        if(length > 0 AND width > 0, length * width, NULL) AS vessel_area,
        if(width > 0, length / width, NULL) AS dimension_ratio,
        if(length > 0, draft / length, NULL) AS draft_to_length_ratio,
        hour(utc)::INTEGER AS hour,
        (dayofweek(utc) + 1)::INTEGER AS day_of_week,
        month(utc)::INTEGER AS month,
        sin(2 * pi() * hour / 24) AS hour_sin,
        cos(2 * pi() * hour / 24) AS hour_cos,
        sin(2 * pi() * day_of_week / 7) AS day_of_week_sin,
        cos(2 * pi() * day_of_week / 7) AS day_of_week_cos,
        sin(2 * pi() * month / 12) AS month_sin,
        cos(2 * pi() * month / 12) AS month_cos,
        (day_of_week IN (1, 7))::INTEGER AS is_weekend,
        (hour < 6 OR hour >= 18)::INTEGER AS is_night_shift,
        (hour BETWEEN 7 AND 16 AND day_of_week BETWEEN 2 AND 6)::INTEGER AS is_gate_hours,
        2 * 6371 * asin(sqrt(sin((here - port) / 2) ** 2 + cos(here) * cos(port) * sin(across / 2) ** 2))
            AS distance_to_port,
        sog < 0.5 AND distance_to_port > 3 AND distance_to_port < 20 AND status = 1 AS is_in_waiting_area,
        degrees(atan2(sin(across) * cos(port), cos(here) * sin(port) - sin(here) * cos(port) * cos(across)))
            AS mirrored_angle,
        timezone('UTC', date_trunc('hour', utc)) AS hour_key,
        avg(sog) OVER (track ROWS 2 PRECEDING) AS sog_smooth,
        (epoch(utc) - lag(epoch(utc)) OVER track)::BIGINT AS gap_seconds,
        status = 5 AND lag(status) OVER track != 5 AS turned_moored
    FROM silver
    WINDOW track AS (PARTITION BY scope, mmsi ORDER BY base_date_time)
),
tracked AS (
    SELECT
        * EXCLUDE (mirrored_angle, turned_moored, hour_key),
        180 - abs(180 - abs(cog - (360 + mirrored_angle) % 360)) AS heading_error,
        180 - abs(180 - abs(cog - (360 - mirrored_angle) % 360)) AS true_heading_error,
        if(gap_seconds >= 60, (sog_smooth - lag(sog_smooth) OVER track) / (gap_seconds / 3600), NULL)
            AS acceleration,
        coalesce(sum(gap_seconds) FILTER (sog < 0.5) OVER track, 0) / 3600 AS time_in_zone_hours,
        hour_key,
        count(DISTINCT mmsi) OVER same_hour AS ship_density,
        avg(sog) OVER same_hour AS avg_port_speed,
        count(DISTINCT if(turned_moored, mmsi, NULL)) OVER same_hour AS port_throughput,
        count(*) FILTER (gap_seconds IS NULL OR gap_seconds > 86400) OVER track AS visit_id
    FROM described
    WINDOW
        track AS (PARTITION BY scope, mmsi ORDER BY base_date_time),
        same_hour AS (PARTITION BY scope, hour_key)
)
SELECT
    *,
    min(base_date_time) FILTER (status = 5 OR (sog < 0.5 AND distance_to_port < 2)) OVER visit AS t_moored,
    (epoch(t_moored) - epoch(min(base_date_time) OVER visit)) / 60 AS delay_minutes,
    coalesce(sum(gap_seconds) FILTER (sog < 0.5 AND gap_seconds < 86400) OVER (visit ORDER BY base_date_time), 0)
        / 3600 AS visit_dwell_hours
FROM tracked
WINDOW visit AS (PARTITION BY scope, mmsi, visit_id)
