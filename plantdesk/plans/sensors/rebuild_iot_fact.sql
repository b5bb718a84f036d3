SELECT *, TIMESTAMP '2025-12-01 02:30:00' AS data_loaded_at FROM iot_fact
