SELECT ticket_id,
       count(*) FILTER (is_stored) AS record_count,
       count(*) FILTER (NOT is_stored) AS message_count,
       CASE WHEN message_count = 0 THEN 'only_stored'
            WHEN record_count = 0 THEN 'only_topic'
            WHEN count(DISTINCT content) FILTER (is_stored) = count(DISTINCT content)
             AND count(DISTINCT content) FILTER (NOT is_stored) = count(DISTINCT content)
                THEN 'same'
            ELSE 'different'
       END AS match_status
FROM (
    SELECT *, [client_id, created_at, request, request_type, priority] AS content
    FROM judged_tickets
    WHERE has_id
)
GROUP BY ticket_id
