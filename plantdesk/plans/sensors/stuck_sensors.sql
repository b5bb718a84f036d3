WITH flat_days AS (
    SELECT sensor_id, metric, reading_date,
           min(reading_value) AS stuck_value, count(*) AS readings
    FROM distinct_readings
    GROUP BY ALL
    HAVING count(DISTINCT reading_value) = 1
), marked AS (
    SELECT *, (reading_date - 1, stuck_value)
        IS DISTINCT FROM lag((reading_date, stuck_value)) OVER by_day AS starts_spell
    FROM flat_days
    WINDOW by_day AS (PARTITION BY sensor_id, metric ORDER BY reading_date)
), numbered AS (
    SELECT *, count(*) FILTER (starts_spell)
        OVER (PARTITION BY sensor_id, metric ORDER BY reading_date) AS spell
    FROM marked
)
SELECT sensor_id, metric, stuck_value,
       min(reading_date) AS first_date, max(reading_date) AS last_date,
       sum(readings)::BIGINT AS reading_count
FROM numbered
GROUP BY sensor_id, metric, stuck_value, spell
HAVING reading_count >= 6
