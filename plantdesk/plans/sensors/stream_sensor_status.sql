SELECT reading.sensor_id, metric, measured_at, reading_value,
       CASE WHEN sensor.sensor_id IS NULL THEN 'unregistered'
            WHEN reading_value < low_limit THEN 'low'
            WHEN reading_value > high_limit THEN 'high'
            ELSE 'ok'
       END AS limit_status
FROM distinct_readings reading
LEFT JOIN sensor_registry sensor ON sensor.sensor_id = reading.sensor_id
QUALIFY row_number() OVER (
    PARTITION BY reading.sensor_id, metric ORDER BY measured_at DESC, reading_value DESC) = 1
