-- A version holds from its own time until the earliest time of any version that beats it.
WITH spans AS (
    SELECT *, min(modified_at) OVER (
        PARTITION BY order_id ORDER BY row_version DESC, from_delta DESC
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS beaten_at
    FROM order_versions
    WHERE modified_at IS NOT NULL
), open_spans AS (
    SELECT client_id, modified_at, coalesce(beaten_at, 'infinity') AS beaten_at, revenue
    FROM spans
    LEFT JOIN (SELECT order_id, sum(revenue) AS revenue FROM priced_lines GROUP BY ALL)
        USING (order_id)
    WHERE NOT is_deleted AND order_status = 'open'
)
SELECT msg_partition, msg_offset, msg_timestamp, ticket_id, m.client_id,
       count(s.client_id) AS open_orders,
       coalesce(sum(revenue), 0)::DECIMAL(38, 4) AS open_revenue
FROM decoded_messages m
LEFT JOIN open_spans s
    ON s.client_id = m.client_id AND modified_at <= msg_timestamp AND msg_timestamp < beaten_at
GROUP BY ALL
