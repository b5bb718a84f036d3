SELECT row_number() OVER (ORDER BY msg_timestamp DESC, msg_partition DESC, msg_offset DESC)
           AS recency,
       msg_partition, msg_offset, msg_timestamp,
       ticket_id, client_id, created_at, request, request_type, priority
FROM decoded_messages
QUALIFY recency <= 10000
