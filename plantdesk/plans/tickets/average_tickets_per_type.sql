SELECT request_type, count(*) AS ticket_count,
       avg(count(*)) OVER () AS average_per_type,
       count(*) / avg(count(*)) OVER () AS ratio_to_average
FROM ticket_records
GROUP BY request_type
