SELECT sensor_id, metric, count(*) AS day_count,
       regr_slope(daily_median, day_number) AS change_per_day,
       regr_r2(daily_median, day_number) AS fit
FROM (
    SELECT sensor_id, metric, reading_date - DATE '1970-01-01' AS day_number,
           list_sort(list(reading_value))[(count(*) + 1) // 2] AS daily_median
    FROM distinct_readings
    GROUP BY ALL
)
GROUP BY sensor_id, metric
HAVING day_count >= 14 AND count(DISTINCT daily_median) > 1 AND fit >= 0.7
