SELECT line_id, order_id, order_date AS sale_date, order_status,
       client_id, account_name, region, nation, segment,
       product_id, product_name, category, quantity, revenue
FROM priced_lines
JOIN erp_orders USING (order_id)
LEFT JOIN crm_accounts USING (client_id)
LEFT JOIN erp_products USING (product_id)
