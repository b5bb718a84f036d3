SELECT order_id, row_version, client_id, order_date, order_status,
       modified_at AS valid_from,
       lead(modified_at) OVER by_version AS valid_to,
       lead(row_version) OVER by_version IS NULL AS is_current
FROM (
    FROM order_versions
    QUALIFY row_number() OVER (PARTITION BY order_id, row_version ORDER BY from_delta DESC) = 1
)
WINDOW by_version AS (PARTITION BY order_id ORDER BY row_version)
QUALIFY NOT is_deleted
