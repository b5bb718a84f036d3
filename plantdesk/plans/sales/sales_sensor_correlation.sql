SELECT site, metric, count(*) AS day_count,
       CASE WHEN count(*) >= 3 AND count(DISTINCT revenue) > 1
                AND count(DISTINCT round(daily_mean, 10)) > 1
           THEN corr(revenue, daily_mean)
       END AS correlation
FROM (
    SELECT order_date, sum(revenue) AS revenue
    FROM erp_orders JOIN priced_lines USING (order_id)
    GROUP BY ALL
)
JOIN (
    SELECT reading_date, site, metric, avg(reading_value) AS daily_mean
    FROM measurements LEFT JOIN sensor_registry USING (sensor_id)
    GROUP BY ALL
) ON reading_date = order_date
GROUP BY site, metric
