SELECT payload_key,
       payload_key IN ('ticket_id', 'client_id', 'created_at',
                       'request', 'request_type', 'priority')
           AS in_schema,
       count(*) AS message_count,
       count(*) / (SELECT count(payload) FROM ticket_payloads) AS message_share,
       min(msg_timestamp) AS first_seen_at,
       max(msg_timestamp) AS last_seen_at
FROM (
    SELECT unnest(list_distinct(json_keys(payload))) AS payload_key, msg_timestamp
    FROM ticket_payloads
)
GROUP BY payload_key
