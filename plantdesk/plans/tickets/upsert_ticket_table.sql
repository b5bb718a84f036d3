SELECT ticket_id, client_id, created_at, request, request_type, priority, assigned_team,
       CASE WHEN is_stored THEN 'stored'
            WHEN bool_or(is_stored) OVER (PARTITION BY ticket_id) THEN 'replaced'
            ELSE 'inserted'
       END AS origin
FROM judged_tickets
WHERE has_id
QUALIFY row_number() OVER (
    PARTITION BY ticket_id
    ORDER BY is_stored, msg_timestamp DESC, msg_partition DESC, msg_offset DESC,
             client_id NULLS LAST, created_at NULLS LAST, request NULLS LAST,
             request_type NULLS LAST, priority NULLS LAST) = 1
