-- uses: bronze_pings, type_medians, silver_pings
WITH cells AS (
    SELECT
        mmsi,
        unnest(['draft', 'length', 'width', 'sog', 'cog']) AS column_name,
        unnest([bronze.draft, bronze.length, bronze.width, bronze.sog, bronze.cog]) AS reported,
        unnest([median_draft, median_length, median_width, 0, 0]) AS fallback,
        unnest([silver.draft, silver.length, silver.width, silver.sog, silver.cog]) AS outcome
    FROM bronze_pings AS bronze
    JOIN type_medians USING (vessel_type)
    JOIN silver_pings AS silver USING (mmsi, base_date_time)
),
by_ship AS (
    SELECT *, count(reported) OVER (PARTITION BY mmsi, column_name) = 0 AS never_reported FROM cells
)
SELECT
    column_name,
    count(*) AS pings,
    count(*) FILTER (reported IS NULL) AS original_nulls,
    count(*) FILTER (never_reported) AS after_ship_fill,
    count(*) FILTER (never_reported AND fallback IS NULL) AS after_fallback,
    count(*) FILTER (outcome IS NULL) AS final_nulls
FROM by_ship
GROUP BY column_name
