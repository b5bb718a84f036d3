WITH RECURSIVE tickets AS (
    SELECT DISTINCT lower(ticket_id) AS ticket_id FROM stored_tickets WHERE valid_id
), quotes AS (
    SELECT lower(ticket_id) AS ticket_id,
           unnest(regexp_extract_all(
               lower(request), '[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}')) AS other_id
    FROM stored_tickets
    WHERE valid_id
), known_quotes AS (
    FROM quotes WHERE other_id IN (FROM tickets)
), links AS (
    SELECT ticket_id, other_id FROM known_quotes
    UNION
    SELECT other_id, ticket_id FROM known_quotes
), reached AS (
    SELECT ticket_id, ticket_id AS origin FROM tickets
    UNION
    SELECT other_id, origin FROM reached JOIN links USING (ticket_id) WHERE origin < other_id
)
SELECT ticket_id, min(origin) AS thread_id,
       count(*) OVER (PARTITION BY min(origin)) AS thread_size
FROM reached
GROUP BY ticket_id
