-- uses: ping_values
SELECT DISTINCT ON (hour_key) hour_key, ship_density, avg_port_speed, port_throughput FROM ping_values
