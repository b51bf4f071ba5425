-- uses: visit_features_retrospective
SELECT
    arrival.*,
    draft_width_ratio, size_category,
    rolling_delay_5, rolling_delay_10, rolling_delay_20, arrivals_24h, arrivals_48h,
    avg(arrival_density) OVER (
        ORDER BY arrival.arrival_time, mmsi, visit_id ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING
    ) AS recent_density_trend,
    vessel_type_avg_delay, prev_ship_delay, rolling_delay_std_10
FROM visit_arrival_features AS arrival
JOIN visit_features_retrospective USING (mmsi, visit_id)
