SELECT assigned_team,
       row_number() OVER (PARTITION BY assigned_team ORDER BY ticket_count DESC, client_id)
           AS client_rank,
       client_id, account_name, ticket_count, team_share
FROM (
    SELECT assigned_team, client_id, count(*) AS ticket_count,
           count(*) / sum(count(*)) OVER (PARTITION BY assigned_team) AS team_share
    FROM stored_tickets
    GROUP BY assigned_team, client_id
)
LEFT JOIN crm_accounts USING (client_id)
WHERE client_id IS NOT NULL
QUALIFY client_rank <= 10
