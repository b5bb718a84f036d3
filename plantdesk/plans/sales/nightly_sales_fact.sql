SELECT *,
       TIMESTAMP '2025-12-01 02:30:00' AS data_loaded_at,
       (SELECT max(modified_at) FROM order_versions) AS data_is_fresh_as_of
FROM current_fact
