SELECT ticket_id, client_id, created_at, request, request_type, priority,
       concat_ws(',',
           CASE WHEN NOT has_id THEN 'missing_ticket_id' END,
           CASE WHEN has_id AND NOT valid_id THEN 'invalid_ticket_id' END,
           CASE WHEN has_id AND count(*) OVER (PARTITION BY ticket_id) > 1
               THEN 'duplicate_ticket_id' END,
           CASE WHEN NOT valid_client THEN 'invalid_client_id' END,
           CASE WHEN created IS NULL THEN 'invalid_created_at' END,
           CASE WHEN NOT valid_request THEN 'request_too_long' END,
           CASE WHEN NOT valid_type THEN 'invalid_request_type' END,
           CASE WHEN NOT valid_priority THEN 'invalid_priority' END
       ) AS violations
FROM stored_tickets
