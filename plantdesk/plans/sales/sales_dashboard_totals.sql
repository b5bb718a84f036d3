SELECT CASE grouping(region, category)
           WHEN 0 THEN 'category' WHEN 1 THEN 'region' ELSE 'month'
       END AS grain,
       date_trunc('month', order_date)::DATE AS sale_month, region, category,
       count(DISTINCT order_id) AS order_count,
       sum(units)::BIGINT AS quantity,
       sum(revenue) AS revenue
FROM current_orders
JOIN priced_lines USING (order_id)
LEFT JOIN crm_accounts USING (client_id)
LEFT JOIN erp_products USING (product_id)
GROUP BY sale_month, ROLLUP (region, category)
