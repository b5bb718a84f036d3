WITH judged AS (
    SELECT *,
           CASE WHEN value < low_limit THEN 'low' WHEN value > high_limit THEN 'high' END
               AS limit_status,
           lead(measured_at) OVER in_time AS next_at,
           row_number() OVER in_time AS place
    FROM series_points JOIN sensor_registry USING (sensor_id)
    WINDOW in_time AS (PARTITION BY sensor_id, metric ORDER BY measured_at)
), breaches AS (
    SELECT *,
           place - row_number() OVER (PARTITION BY sensor_id, metric, limit_status ORDER BY place)
               AS run
    FROM judged
    WHERE limit_status IS NOT NULL
)
SELECT sensor_id, metric, site, limit_status,
       min(measured_at) AS raised_at,
       arg_max_null(next_at, place) AS cleared_at,
       count(*) AS reading_count,
       CASE limit_status WHEN 'low' THEN min(value) ELSE max(value) END AS worst_value
FROM breaches
GROUP BY sensor_id, metric, site, limit_status, run
