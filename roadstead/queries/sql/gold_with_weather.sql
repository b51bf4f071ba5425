-- uses: gold_pings, hourly_weather
SELECT * FROM gold_pings LEFT JOIN hourly_weather USING (hour_key)
