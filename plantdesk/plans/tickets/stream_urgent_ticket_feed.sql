SELECT msg_partition, msg_offset,
       ticket_id, client_id, created_at, request, request_type, priority,
       assigned_team, account_name, segment
FROM sent_tickets
LEFT JOIN crm_accounts USING (client_id)
WHERE is_urgent
