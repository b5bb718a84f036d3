WITH windows AS (
    SELECT time_bucket(INTERVAL 5 MINUTES, created) - to_minutes(minutes_back) AS window_start,
           assigned_team, count(*) AS urgent_count
    FROM (SELECT *, unnest([0, 5, 10]) AS minutes_back FROM sent_tickets)
    WHERE is_urgent AND created IS NOT NULL
    GROUP BY ALL
)
SELECT this.window_start, this.window_start + INTERVAL 15 MINUTES AS window_end,
       this.assigned_team, this.urgent_count,
       coalesce(previous.urgent_count, 0) AS previous_count
FROM windows this
LEFT JOIN windows previous
    ON previous.assigned_team = this.assigned_team
   AND previous.window_start = this.window_start - INTERVAL 15 MINUTES
WHERE this.urgent_count >= 5 AND this.urgent_count >= 3 * previous_count
