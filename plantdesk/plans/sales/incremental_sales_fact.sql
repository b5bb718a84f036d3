SELECT sale_date, region, nation, segment,
       coalesce(max(order_count) FILTER (is_new), 0) AS order_count,
       coalesce(max(quantity) FILTER (is_new), 0) AS quantity,
       coalesce(max(revenue) FILTER (is_new), 0) AS revenue,
       CASE WHEN count(*) = 2 THEN 'update' WHEN bool_or(is_new) THEN 'insert' ELSE 'delete' END
           AS action
FROM (
    SELECT *, true AS is_new FROM (FROM current_fact EXCEPT FROM initial_fact)
    UNION ALL
    SELECT *, false FROM (FROM initial_fact EXCEPT FROM current_fact)
)
GROUP BY sale_date, region, nation, segment
