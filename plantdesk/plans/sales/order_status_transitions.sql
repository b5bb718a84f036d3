WITH versions AS (
    SELECT *, CASE WHEN is_deleted THEN '(deleted)' ELSE order_status END AS to_status
    FROM order_versions
    QUALIFY row_number() OVER (PARTITION BY order_id, row_version ORDER BY from_delta DESC) = 1
), changes AS (
    SELECT * FROM versions
    WINDOW by_version AS (PARTITION BY order_id ORDER BY row_version)
    QUALIFY row_number() OVER by_version = 1
         OR lag(to_status) OVER by_version IS DISTINCT FROM to_status
), steps AS (
    SELECT lag(to_status) OVER by_version AS from_status, to_status,
           epoch_us(modified_at) - epoch_us(lag(modified_at) OVER by_version) AS micros
    FROM changes
    WINDOW by_version AS (PARTITION BY order_id ORDER BY row_version)
    QUALIFY row_number() OVER by_version > 1
)
SELECT from_status, to_status, count(*) AS change_count, avg(micros) / 3600e6 AS mean_hours
FROM steps
GROUP BY ALL
