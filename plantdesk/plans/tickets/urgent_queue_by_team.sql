SELECT assigned_team,
       row_number() OVER (
           PARTITION BY assigned_team
           ORDER BY priority = 'high', created NULLS LAST, msg_partition, msg_offset
       ) AS queue_position,
       msg_partition, msg_offset, ticket_id, created_at, priority
FROM sent_tickets
WHERE is_urgent
