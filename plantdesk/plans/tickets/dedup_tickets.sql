SELECT msg_partition, msg_offset, msg_timestamp,
       ticket_id, client_id, created_at, request, request_type, priority
FROM sent_tickets
QUALIFY NOT has_id OR row_number() OVER (
    PARTITION BY ticket_id ORDER BY msg_timestamp, msg_partition, msg_offset) = 1
