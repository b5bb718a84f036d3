SELECT reading_date,
       time_bucket(INTERVAL 5 MINUTES, measured) AS window_start,
       window_start + INTERVAL 5 MINUTES AS window_end,
       metric,
       count(*) AS reading_count,
       sum(reading_value)::DECIMAL(28, 2) AS value_sum,
       sum(reading_value)::DOUBLE / count(*) AS value_avg,
       reading_date IN (
           SELECT reading_date FROM measurements
           WHERE received_at >= TIMESTAMPTZ '2025-11-10 00:00:00+00'
       ) AS rebuilt
FROM measurements
GROUP BY reading_date, window_start, metric
