-- uses: bronze_pings
SELECT
    batch,
    count(*) AS pings,
    count(DISTINCT mmsi) AS ships,
    count(DISTINCT timezone('UTC', base_date_time)::DATE) AS days,
    count(*) FILTER (file_date > timezone('UTC', base_date_time)::DATE) AS late_pings,
    min(base_date_time) AS first_time,
    max(base_date_time) AS last_time,
    min(latitude) AS min_latitude,
    max(latitude) AS max_latitude,
    min(longitude) AS min_longitude,
    max(longitude) AS max_longitude,
    min(vessel_type) AS min_vessel_type,
    max(vessel_type) AS max_vessel_type
FROM bronze_pings
GROUP BY batch
