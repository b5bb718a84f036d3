SELECT order_id, client_id, order_date, order_status, modified_at, row_version
FROM current_orders
