-- The spacing and escaping of a payload may differ from this one's.
SELECT 'client_tickets' AS topic, to_json(ticket)::VARCHAR AS payload, ticket.*
FROM (
    SELECT ticket_id, client_id, coalesce(created_at, '2025-12-01T02:30:00') AS created_at,
           request, request_type, priority
    FROM stored_tickets
    WHERE valid_type AND valid_priority
) ticket
