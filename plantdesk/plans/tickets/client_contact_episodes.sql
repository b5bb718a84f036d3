WITH contacts AS (
    SELECT DISTINCT ticket_id, client_id, created_at, request, request_type, priority,
           created, is_urgent
    FROM stored_tickets
    WHERE client_id IS NOT NULL AND created IS NOT NULL
), paused AS (
    SELECT *, created - lag(created) OVER (PARTITION BY client_id ORDER BY created) AS pause
    FROM contacts
), numbered AS (
    SELECT *, count(*) FILTER (pause > INTERVAL 30 MINUTES)
        OVER (PARTITION BY client_id ORDER BY created) AS episode
    FROM paused
)
SELECT client_id, min(created) AS started_at, max(created) AS ended_at,
       count(*) AS ticket_count, count(*) FILTER (is_urgent) AS urgent_count
FROM numbered
GROUP BY client_id, episode
