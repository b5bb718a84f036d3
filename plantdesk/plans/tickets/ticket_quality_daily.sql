SELECT message_date, field_name,
       count(*) AS message_count,
       count(*) FILTER (content IS NULL) AS null_count,
       count(content) FILTER (NOT is_valid) AS invalid_count,
       count(content) FILTER (is_valid) / count(*) AS valid_share
FROM (
    SELECT message_date,
           unnest(['ticket_id', 'client_id', 'created_at', 'request', 'request_type', 'priority'])
               AS field_name,
           unnest([ticket_id, client_id, created_at, request, request_type, priority]) AS content,
           unnest([valid_id, valid_client, created IS NOT NULL,
                   valid_request, valid_type, valid_priority]) AS is_valid
    FROM sent_tickets
)
GROUP BY message_date, field_name
