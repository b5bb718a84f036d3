SELECT CASE grouping(request_type, priority)
           WHEN 0 THEN 'type_priority' WHEN 1 THEN 'type' WHEN 2 THEN 'priority' ELSE 'all'
       END AS grain,
       request_type, priority,
       count(*) AS ticket_count,
       count(DISTINCT client_id) AS unique_clients,
       count(*) / (SELECT count(*) FROM ticket_records) AS ticket_share
FROM ticket_records
GROUP BY CUBE (request_type, priority)
HAVING count(*) > 0
