-- uses: visit_interaction_features, port_delay_history, recent_arrival_counts, ship_and_type_delay_history
SELECT
    arrival.* EXCLUDE (
        arrival_sog, arrival_cog, arrival_distance, arrival_heading_error, arrival_density, arrival_port_speed,
        arrival_throughput, arrival_wind, arrival_gusts, arrival_precip, arrival_wave, arrival_swell
    ),
    visit_summary_features.* EXCLUDE (mmsi, visit_id),
    visit_interaction_features.* EXCLUDE (mmsi, visit_id),
    rolling_delay_5, rolling_delay_10, rolling_delay_20, arrivals_24h, arrivals_48h,
    recent_density_trend, vessel_type_avg_delay, prev_ship_delay, rolling_delay_std_10
FROM visit_arrival_features AS arrival
JOIN visit_summary_features USING (mmsi, visit_id)
JOIN visit_interaction_features USING (mmsi, visit_id)
JOIN port_delay_history USING (mmsi, visit_id)
JOIN recent_arrival_counts USING (mmsi, visit_id)
JOIN ship_and_type_delay_history USING (mmsi, visit_id)
