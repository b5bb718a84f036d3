WITH sound AS (
    SELECT *, row_number() OVER (
        PARTITION BY ticket_id ORDER BY msg_timestamp, msg_partition, msg_offset) AS copy_number
    FROM sent_tickets
    WHERE valid_id AND valid_client AND created IS NOT NULL
      AND valid_request AND valid_type AND valid_priority
)
SELECT count(*) AS total_tickets,
       count(*) FILTER (request_type = 'billing') AS billing_count,
       count(*) FILTER (request_type = 'technical') AS technical_count,
       count(*) FILTER (request_type = 'account') AS account_count,
       count(*) FILTER (request_type = 'general') AS general_count,
       count(*) FILTER (priority = 'critical') AS critical_priority_count,
       count(DISTINCT client_id) AS unique_clients,
       (SELECT count(*) FROM ticket_messages) - (SELECT count(*) FROM sound) AS quarantined_count,
       (SELECT count(*) FROM sound WHERE copy_number > 1) AS duplicate_count
FROM sound
WHERE copy_number = 1
