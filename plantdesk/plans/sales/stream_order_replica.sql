SELECT order_id,
       CASE WHEN NOT is_deleted THEN client_id END AS client_id,
       CASE WHEN NOT is_deleted THEN order_date END AS order_date,
       CASE WHEN NOT is_deleted THEN order_status END AS order_status,
       modified_at, row_version, is_deleted
FROM latest_orders
