WITH RECURSIVE owners AS (
    SELECT account.client_id, coalesce(parent.client_id, account.client_id) AS owner_id
    FROM crm_accounts account
    LEFT JOIN crm_accounts parent ON parent.client_id = account.parent_client_id
), above AS (
    SELECT client_id, owner_id FROM owners
    UNION
    SELECT above.client_id, owners.owner_id
    FROM above JOIN owners ON owners.client_id = above.owner_id
), grouped AS (
    SELECT client_id, min(owner_id) AS group_id
    FROM above
    WHERE owner_id IN (SELECT client_id FROM above WHERE client_id = owner_id)
    GROUP BY client_id
)
SELECT client_id, group_id,
       count(*) OVER (PARTITION BY group_id) AS group_size,
       coalesce(tickets, 0) AS ticket_count,
       (sum(coalesce(tickets, 0)) OVER (PARTITION BY group_id))::BIGINT AS group_ticket_count
FROM grouped
LEFT JOIN (SELECT client_id, count(*) AS tickets FROM ticket_records GROUP BY ALL) USING (client_id)
