SELECT make_timestamp(epoch_us(received_at))::DATE AS arrival_date, site, protocol,
       count(*) AS reading_count,
       count(*) FILTER (delay_seconds < 0) AS ahead_count,
       count(*) FILTER (delay_seconds BETWEEN 0 AND 59) AS on_time_count,
       count(*) FILTER (delay_seconds BETWEEN 60 AND 86399) AS late_count,
       count(*) FILTER (delay_seconds >= 86400) AS buffered_count,
       max(delay_seconds) AS max_delay_seconds
FROM (
    SELECT *, epoch_us(received_at) - epoch_us(measured_at) AS delay,
           delay // 1000000 - (delay % 1000000 < 0)::BIGINT AS delay_seconds
    FROM sensor_readings
    WHERE measured_at IS NOT NULL
)
LEFT JOIN sensor_registry USING (sensor_id)
GROUP BY ALL
