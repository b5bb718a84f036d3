SELECT sensor_id, site, silent_from, silent_until,
       (epoch_us(silent_until) - epoch_us(silent_from)) // 1000000 AS silent_seconds
FROM (
    SELECT sensor_id, measured_at AS silent_until,
           lag(measured_at) OVER (PARTITION BY sensor_id ORDER BY measured_at) AS silent_from
    FROM sensor_readings
    WHERE measured_at IS NOT NULL
)
JOIN sensor_registry USING (sensor_id)
WHERE interval_seconds > 0
  AND epoch_us(silent_until) - epoch_us(silent_from) > interval_seconds::BIGINT * 3000000
