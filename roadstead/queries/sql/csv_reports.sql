-- uses: csv_fields
-- Each data line with its typed values and the day of its file.
WITH cells AS (
    SELECT * EXCLUDE (fields, names), unnest(names) AS name, nullif(unnest(fields), '') AS text
    FROM csv_fields
),
typed AS (
    SELECT
        *,
        if(isfinite(TRY_CAST(text AS DOUBLE)), TRY_CAST(text AS DOUBLE), NULL) AS number,
        if(number = floor(number), TRY_CAST(text AS BIGINT), NULL) AS whole,
        TRY_CAST(whole AS INTEGER) AS code,
        if(
            regexp_full_match(text, '\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d'),
            try_strptime(replace(text, 'T', ' '), '%Y-%m-%d %H:%M:%S') AT TIME ZONE 'UTC',
            NULL
        ) AS instant
    FROM cells
)
SELECT
    file_name,
    line_no,
    max(whole) FILTER (name IN ('MMSI', 'mmsi')) AS mmsi,
    max(instant) FILTER (name IN ('BaseDateTime', 'base_date_time')) AS base_date_time,
    max(number) FILTER (name IN ('LAT', 'latitude')) AS latitude,
    max(number) FILTER (name IN ('LON', 'longitude')) AS longitude,
    max(number) FILTER (name IN ('SOG', 'sog')) AS sog,
    max(number) FILTER (name IN ('COG', 'cog')) AS cog,
    max(number) FILTER (name IN ('Heading', 'heading')) AS heading,
    max(text) FILTER (name IN ('VesselName', 'vessel_name')) AS vessel_name,
    max(text) FILTER (name IN ('IMO', 'imo')) AS imo,
    max(text) FILTER (name IN ('CallSign', 'call_sign')) AS call_sign,
    max(code) FILTER (name IN ('VesselType', 'vessel_type')) AS vessel_type,
    max(code) FILTER (name IN ('Status', 'status')) AS status,
    max(number) FILTER (name IN ('Length', 'length')) AS length,
    max(number) FILTER (name IN ('Width', 'width')) AS width,
    max(number) FILTER (name IN ('Draft', 'draft')) AS draft,
    max(code) FILTER (name IN ('Cargo', 'cargo')) AS cargo,
    max(text) FILTER (name IN ('TransceiverClass', 'transceiver')) AS transceiver,
    TRY_CAST(regexp_extract(file_name, 'ais-(\d{4}-\d\d-\d\d)', 1) AS DATE) AS file_date,
    well_formed,
    line
FROM typed
GROUP BY file_name, line_no, well_formed, line
