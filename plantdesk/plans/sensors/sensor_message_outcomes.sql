SELECT message_date,
       CASE WHEN payload IS NULL THEN 'undecodable'
            WHEN metric IS NULL THEN 'no_metric'
            WHEN measured IS NULL THEN 'no_time'
            WHEN reading_value IS NULL THEN 'no_value'
            ELSE 'reading'
       END AS outcome,
       count(*) AS message_count
FROM decoded_measurements
GROUP BY ALL
