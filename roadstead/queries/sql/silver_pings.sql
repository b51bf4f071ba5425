-- uses: ping_values
SELECT
    mmsi, base_date_time, latitude, longitude, sog, cog, heading, vessel_name, imo, call_sign,
    vessel_type, status, length, width, draft, cargo, transceiver, COLUMNS('_imputed_flag$')
FROM ping_values
