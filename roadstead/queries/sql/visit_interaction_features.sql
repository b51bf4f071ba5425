-- uses: visit_arrival_features, visit_summary_features
SELECT
    mmsi,
    visit_id,
    avg_density * vessel_area AS density_x_area,
    avg_sog * first_distance AS sog_x_distance,
    draft / nullif(width + 1e-6, 0) AS draft_width_ratio,
    avg_density / (avg_throughput + 1e-6) AS congestion_pressure,
    avg_wind * avg_swell AS weather_severity,
    first_distance - min_distance AS distance_range,
    CASE WHEN vessel_area < 1000 THEN 0 WHEN vessel_area < 5000 THEN 1 WHEN vessel_area < 15000 THEN 2 ELSE 3 END
        AS size_category
FROM visit_summary_features
JOIN visit_arrival_features USING (mmsi, visit_id)
