-- uses: ping_values
SELECT
    mmsi, base_date_time, hour_key, hour, day_of_week, month, COLUMNS('_(sin|cos)$'),
    is_weekend, is_night_shift, is_gate_hours
FROM ping_values
