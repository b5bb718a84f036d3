FROM (
    SELECT line_id, line.order_id, unnest([
        CASE WHEN latest.order_id IS NULL THEN 'unknown_order' END,
        CASE WHEN is_deleted THEN 'deleted_order' END,
        CASE WHEN NOT is_deleted AND order_date IS NULL THEN 'missing_order_date' END,
        CASE WHEN NOT is_deleted AND account.client_id IS NULL THEN 'unknown_account' END,
        CASE WHEN product.product_id IS NULL THEN 'unknown_product' END,
        CASE WHEN quantity IS NULL OR unit_price IS NULL THEN 'missing_amount' END
    ]) AS problem
    FROM erp_order_lines line
    LEFT JOIN latest_orders latest ON latest.order_id = line.order_id
    LEFT JOIN crm_accounts account ON account.client_id = latest.client_id
    LEFT JOIN erp_products product ON product.product_id = line.product_id
)
WHERE problem IS NOT NULL
