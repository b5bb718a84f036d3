SELECT *,
       (sum(ticket_count) OVER (
           PARTITION BY assigned_team ORDER BY ticket_date RANGE INTERVAL 6 DAYS PRECEDING
       ))::BIGINT AS tickets_last_7_days
FROM (
    SELECT created::DATE AS ticket_date, assigned_team,
           count(*) AS ticket_count,
           count(*) FILTER (is_urgent) AS urgent_count,
           count(DISTINCT client_id) AS unique_clients
    FROM stored_tickets
    WHERE created IS NOT NULL
    GROUP BY ALL
)
