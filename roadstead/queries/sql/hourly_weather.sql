WITH responses AS (
    SELECT 'air' AS service, response_id, TRY_CAST(body AS JSON) -> 'hourly' AS hourly FROM weather_responses
    UNION ALL
    SELECT 'sea', response_id, TRY_CAST(body AS JSON) -> 'hourly' FROM marine_responses
),
entries AS (
    SELECT
        service,
        response_id,
        generate_subscripts(hourly ->> '$.time[*]', 1) AS place,
        try_strptime(unnest(hourly ->> '$.time[*]'), '%Y-%m-%dT%H:%M') AS wall_clock,
        TRY_CAST(unnest(hourly -> '$.wind_speed_10m[*]')::VARCHAR AS DOUBLE) AS wind_speed_10m,
        TRY_CAST(unnest(hourly -> '$.wind_gusts_10m[*]')::VARCHAR AS DOUBLE) AS wind_gusts_10m,
        TRY_CAST(unnest(hourly -> '$.precipitation[*]')::VARCHAR AS DOUBLE) AS precipitation,
        TRY_CAST(unnest(hourly -> '$.weather_code[*]')::VARCHAR AS INTEGER) AS weather_code,
        TRY_CAST(unnest(hourly -> '$.wave_height[*]')::VARCHAR AS DOUBLE) AS wave_height,
        TRY_CAST(unnest(hourly -> '$.swell_wave_height[*]')::VARCHAR AS DOUBLE) AS swell_wave_height
    FROM responses
),
newest AS (
    -- Pacific time is 8 hours behind UTC in winter and 7 in summer. Winter wins where both fit.
    SELECT
        *,
        list_filter(
            [timezone('UTC', wall_clock + INTERVAL 8 HOUR), timezone('UTC', wall_clock + INTERVAL 7 HOUR)],
            lambda instant: timezone('America/Los_Angeles', instant) = wall_clock
        )[1] AS hour_key
    FROM entries
    QUALIFY row_number() OVER (PARTITION BY service, wall_clock ORDER BY response_id DESC, place DESC) = 1
)
SELECT
    air.hour_key,
    air.wind_speed_10m,
    air.wind_gusts_10m,
    air.precipitation,
    air.weather_code,
    sea.wave_height,
    sea.swell_wave_height
FROM newest AS air
LEFT JOIN newest AS sea ON sea.service = 'sea' AND sea.hour_key = air.hour_key
WHERE air.service = 'air' AND air.hour_key IS NOT NULL
