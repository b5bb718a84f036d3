SELECT fact_date, metric, order_count, revenue, reading_count, value_avg,
       sales_fresh_as_of, sensors_fresh_as_of
FROM (
    SELECT order_date AS fact_date, count(DISTINCT order_id) AS order_count,
           sum(revenue) AS revenue, max(modified_at) AS sales_fresh_as_of
    FROM current_orders JOIN priced_lines USING (order_id)
    GROUP BY ALL
)
JOIN (
    SELECT reading_date AS fact_date, metric, count(*) AS reading_count,
           sum(reading_value)::DOUBLE / count(*) AS value_avg,
           max(measured_at) AS sensors_fresh_as_of
    FROM measurements
    GROUP BY ALL
) USING (fact_date)
