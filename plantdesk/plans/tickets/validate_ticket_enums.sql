SELECT ticket_id, client_id, created_at, request, request_type, priority,
       CASE WHEN NOT valid_type THEN 'invalid_request_type'
            WHEN NOT valid_priority THEN 'invalid_priority'
       END AS reject_reason
FROM stored_tickets
