-- data_loaded_at is the time of writing, and so differs from run to run.
SELECT *, now() AS data_loaded_at FROM iot_fact
