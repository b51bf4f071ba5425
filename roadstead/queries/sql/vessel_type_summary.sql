-- uses: silver_pings
SELECT
    vessel_type,
    count(DISTINCT mmsi) AS ships,
    count(*) AS pings,
    avg(sog) AS avg_sog,
    avg(length) AS avg_length,
    avg(draft) AS avg_draft
FROM silver_pings
GROUP BY vessel_type
