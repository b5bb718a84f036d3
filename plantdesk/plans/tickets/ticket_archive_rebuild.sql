SELECT message_date AS archive_date,
       count(*) AS total_tickets,
       count(*) FILTER (request_type = 'billing') AS billing_count,
       count(*) FILTER (request_type = 'technical') AS technical_count,
       count(*) FILTER (request_type = 'account') AS account_count,
       count(*) FILTER (request_type = 'general') AS general_count,
       count(*) FILTER (priority = 'critical') AS critical_priority_count,
       count(DISTINCT client_id) AS unique_clients
FROM decoded_messages
GROUP BY message_date
