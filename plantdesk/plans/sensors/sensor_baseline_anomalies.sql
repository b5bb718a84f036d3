WITH history AS (
    FROM distinct_readings WHERE measured < TIMESTAMP '2025-11-10'
), levels AS (
    SELECT sensor_id, metric, list_sort(list(reading_value))[(count(*) + 1) // 2] AS baseline
    FROM history
    GROUP BY sensor_id, metric
    HAVING count(*) >= 20
), baselines AS (
    SELECT sensor_id, metric, baseline,
           list_sort(list(abs(reading_value::DECIMAL(19, 2) - baseline)))[(count(*) + 1) // 2]
               ::DECIMAL(19, 2) AS spread
    FROM history JOIN levels USING (sensor_id, metric)
    GROUP BY sensor_id, metric, baseline
)
SELECT sensor_id, metric, measured_at, reading_value, baseline, spread
FROM distinct_readings JOIN baselines USING (sensor_id, metric)
WHERE measured >= TIMESTAMP '2025-11-10'
  AND abs(reading_value::DECIMAL(19, 2) - baseline) > 6 * spread
