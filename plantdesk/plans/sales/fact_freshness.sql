SELECT fact_name, source_rows, data_is_fresh_as_of,
       TIMESTAMP '2025-12-01 02:30:00' AS data_loaded_at,
       floor((epoch_us(data_loaded_at) - epoch_us(data_is_fresh_as_of)) / 1000000)::BIGINT
           AS age_seconds,
       allowed_seconds,
       age_seconds IS NULL OR age_seconds > allowed_seconds AS is_stale
FROM (
    SELECT 'fact_sales', count(*), max(modified_at), 86400::BIGINT FROM order_versions
    UNION ALL
    SELECT 'fact_iot_metrics', count(*), max(measured_at), 60 FROM measurements
) facts(fact_name, source_rows, data_is_fresh_as_of, allowed_seconds)
