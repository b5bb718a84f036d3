SELECT region, segment,
       count(is_urgent) AS ticket_count,
       count(*) FILTER (is_urgent) AS urgent_count,
       count(DISTINCT order_id) AS order_count,
       coalesce(sum(revenue), 0) AS revenue,
       ticket_count / nullif(order_count, 0) AS tickets_per_order
FROM (
    SELECT client_id, is_urgent FROM stored_tickets
    UNION ALL BY NAME
    SELECT client_id, order_id, revenue FROM erp_orders LEFT JOIN priced_lines USING (order_id)
)
LEFT JOIN crm_accounts USING (client_id)
GROUP BY region, segment
