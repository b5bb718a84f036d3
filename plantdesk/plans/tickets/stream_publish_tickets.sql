SELECT request_type, priority,
       CASE WHEN NOT valid_type THEN 'invalid_request_type'
            WHEN NOT valid_priority THEN 'invalid_priority'
            ELSE 'published'
       END AS outcome,
       count(*) AS ticket_count
FROM stored_tickets
GROUP BY ALL
