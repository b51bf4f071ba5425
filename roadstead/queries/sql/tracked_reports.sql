-- Identifiable reports of cargo ships and tankers, with whole seconds and finite measures.
SELECT
    * REPLACE (
        date_trunc('second', base_date_time) AS base_date_time,
        if(isfinite(latitude), latitude, NULL) AS latitude,
        if(isfinite(longitude), longitude, NULL) AS longitude,
        if(isfinite(sog), sog, NULL) AS sog,
        if(isfinite(cog), cog, NULL) AS cog,
        if(isfinite(heading), heading, NULL) AS heading,
        if(isfinite(length), length, NULL) AS length,
        if(isfinite(width), width, NULL) AS width,
        if(isfinite(draft), draft, NULL) AS draft
    )
FROM ais_pings
WHERE mmsi IS NOT NULL AND base_date_time IS NOT NULL AND vessel_type BETWEEN 70 AND 89
