SELECT folder, item, amount
FROM result_amounts
WHERE NOT is_stored AND EXISTS (FROM ticket_messages)
