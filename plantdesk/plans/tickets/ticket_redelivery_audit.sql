SELECT ticket_id,
       count(*) AS message_count,
       count(DISTINCT [client_id, created_at, request, request_type, priority]) AS version_count,
       count(DISTINCT msg_partition) AS partition_count,
       min(msg_timestamp) AS first_sent_at,
       max(msg_timestamp) AS last_sent_at
FROM sent_tickets
WHERE has_id
GROUP BY ticket_id
HAVING count(*) > 1
