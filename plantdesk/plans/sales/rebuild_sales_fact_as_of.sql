SELECT order_date AS sale_date, region, nation, segment,
       count(DISTINCT order_id) AS order_count,
       sum(units)::BIGINT AS quantity,
       sum(revenue) AS revenue
FROM (
    FROM order_versions
    WHERE NOT from_delta OR delivered_at <= TIMESTAMPTZ '2025-11-24 02:30:00+00'
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY row_version DESC, from_delta DESC) = 1
)
JOIN priced_lines USING (order_id)
LEFT JOIN crm_accounts USING (client_id)
WHERE NOT is_deleted
GROUP BY ALL
