-- uses: visit_delays, bronze_pings
-- The visits that keep their label in the clean dataset, with the type of their first ping.
SELECT visits.mmsi, visit_id, t_enter AS arrival_time, t_moored, delay_minutes, vessel_type
FROM visit_delays AS visits
JOIN bronze_pings AS pings ON pings.mmsi = visits.mmsi AND base_date_time = t_enter
WHERE delay_minutes <= 43200
