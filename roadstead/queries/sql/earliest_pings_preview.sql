-- uses: gold_pings
SELECT
    (row_number() OVER (ORDER BY base_date_time, mmsi))::INTEGER AS place,
    mmsi, base_date_time, sog, distance_to_port, acceleration, ship_density, delay_minutes
FROM gold_pings
QUALIFY place <= 10
