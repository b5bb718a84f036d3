SELECT msg_partition, msg_offset,
       CASE WHEN payload IS NULL THEN 'malformed'
            WHEN NOT json_exists(payload, '$.ticket_id') THEN 'missing_ticket_id'
            WHEN NOT json_exists(payload, '$.client_id') THEN 'missing_client_id'
            WHEN NOT json_exists(payload, '$.request') THEN 'missing_request'
            WHEN NOT json_exists(payload, '$.request_type') THEN 'missing_request_type'
            WHEN NOT json_exists(payload, '$.priority') THEN 'missing_priority'
            WHEN NOT valid_type THEN 'invalid_request_type'
            WHEN NOT valid_priority THEN 'invalid_priority'
            ELSE 'accepted'
       END AS outcome,
       ticket_id, client_id,
       coalesce(created_at, CASE outcome WHEN 'accepted' THEN '2025-12-01T02:30:00' END)
           AS created_at,
       request, request_type, priority
FROM sent_tickets
