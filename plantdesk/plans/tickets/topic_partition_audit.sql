WITH messages AS (
    SELECT 'ticket_messages' AS source_table, * FROM ticket_messages
    UNION ALL
    SELECT 'sensor_messages', * FROM sensor_messages
), steps AS (
    SELECT *,
           msg_offset - lag(msg_offset) OVER by_offset - 1 AS skipped,
           msg_timestamp < lag(msg_timestamp) OVER by_offset AS is_backward
    FROM messages
    WINDOW by_offset AS (PARTITION BY source_table, msg_partition ORDER BY msg_offset)
)
SELECT source_table, msg_partition,
       count(*) AS message_count,
       coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS payload_bytes,
       min(msg_offset) AS first_offset,
       max(msg_offset) AS last_offset,
       count(*) FILTER (skipped > 0) AS gap_count,
       coalesce(sum(skipped), 0)::BIGINT AS missing_offsets,
       count(*) FILTER (is_backward) AS backward_count
FROM steps
GROUP BY source_table, msg_partition
