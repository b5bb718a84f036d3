SELECT client_id,
       count(*) AS ticket_count,
       count(DISTINCT ticket_id) FILTER (has_id) AS distinct_tickets,
       count(*) FILTER (is_urgent) AS urgent_count,
       first(request_type ORDER BY of_that_type DESC, request_type) AS usual_request_type,
       min(created) AS first_created_at,
       max(created) AS last_created_at,
       count(DISTINCT created::DATE) AS active_days
FROM (
    SELECT *, count(request_type) OVER (PARTITION BY client_id, request_type) AS of_that_type
    FROM stored_tickets
    WHERE client_id IS NOT NULL
)
GROUP BY client_id
