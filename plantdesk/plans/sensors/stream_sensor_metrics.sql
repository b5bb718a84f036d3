SELECT time_bucket(INTERVAL 1 MINUTE, measured) AS window_start,
       window_start + INTERVAL 1 MINUTE AS window_end,
       site, metric,
       count(*) AS reading_count,
       sum(reading_value)::DECIMAL(28, 2) AS value_sum,
       sum(reading_value)::DOUBLE / count(*) AS value_avg
FROM measurements
LEFT JOIN sensor_registry USING (sensor_id)
GROUP BY window_start, site, metric
