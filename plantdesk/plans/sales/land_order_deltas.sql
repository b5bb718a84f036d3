SELECT make_timestamp(epoch_us(delivered_at))::DATE AS delivery_date,
       count(*) AS row_count,
       count(DISTINCT row_version) AS change_count,
       count(DISTINCT order_id) AS order_count,
       count(DISTINCT row_version) FILTER (change_type = 'D') AS delete_count,
       min(modified_at) AS first_modified_at,
       max(modified_at) AS last_modified_at,
       floor(max(epoch_us(delivered_at) - epoch_us(modified_at)) / 1000000)::BIGINT
           AS max_lag_seconds
FROM erp_order_deltas
GROUP BY ALL
