SELECT CASE WHEN json_type(payload, '$.sensor_id') IN ('BIGINT', 'UBIGINT')
           THEN try_cast(payload ->> '$.sensor_id' AS BIGINT)
       END AS sensor_id,
       metric, measured AS measured_at, reading_value, msg_timestamp AS received_at
FROM decoded_measurements
WHERE payload IS NOT NULL
