SELECT reading_date, site, production_line, metric,
       count(DISTINCT sensor_id) AS sensor_count,
       count(*) AS reading_count,
       min(reading_value) AS value_min,
       max(reading_value) AS value_max,
       sum(reading_value)::DOUBLE / count(*) AS value_avg,
       count(*) FILTER (reading_value < low_limit OR reading_value > high_limit) AS breach_count
FROM distinct_readings
LEFT JOIN sensor_registry USING (sensor_id)
GROUP BY ALL
