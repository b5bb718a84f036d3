SELECT consumer_group, msg_partition, next_offset,
       count(*) FILTER (next_offset IS NULL OR msg_offset >= next_offset) AS unread_count,
       min(msg_timestamp) FILTER (next_offset IS NULL OR msg_offset >= next_offset)
           AS oldest_unread_at
FROM (
    SELECT *, unnest((SELECT list(DISTINCT consumer_group) FROM offset_commits)) AS consumer_group
    FROM ticket_messages
)
LEFT JOIN latest_commits USING (consumer_group, msg_partition)
GROUP BY ALL
