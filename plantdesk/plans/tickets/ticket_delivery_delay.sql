SELECT message_date,
       count(*) AS message_count,
       count(*) FILTER (delay > 600000000) AS late_count,
       list(delay ORDER BY delay)[(50 * count(*) + 99) // 100] AS median_delay_micros,
       list(delay ORDER BY delay)[(99 * count(*) + 99) // 100] AS p99_delay_micros,
       max(delay) AS max_delay_micros
FROM (
    SELECT message_date, epoch_us(msg_timestamp) - epoch_us(created) AS delay
    FROM sent_tickets
    WHERE created IS NOT NULL
)
GROUP BY message_date
