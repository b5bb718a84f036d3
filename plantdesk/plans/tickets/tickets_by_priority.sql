SELECT priority, count(*) AS "count",
       row_number() OVER (ORDER BY count(*) DESC, priority NULLS LAST) AS sort_position
FROM ticket_records
GROUP BY priority
ORDER BY sort_position
