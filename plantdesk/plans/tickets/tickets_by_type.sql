SELECT request_type, count(*) AS "count",
       row_number() OVER (ORDER BY count(*) DESC, request_type NULLS LAST) AS sort_position
FROM ticket_records
GROUP BY request_type
ORDER BY sort_position
