SELECT ticket_id, client_id, created_at, request, request_type, priority, assigned_team
FROM stored_tickets
