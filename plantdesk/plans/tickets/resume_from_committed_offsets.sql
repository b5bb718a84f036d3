SELECT msg_partition, msg_offset,
       ticket_id, client_id, created_at, request, request_type, priority, assigned_team
FROM sent_tickets
LEFT JOIN (FROM latest_commits WHERE consumer_group = 'ticket_reports') USING (msg_partition)
WHERE next_offset IS NULL OR msg_offset >= next_offset
