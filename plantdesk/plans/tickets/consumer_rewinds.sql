SELECT consumer_group, msg_partition,
       committed_at AS rewound_at,
       lag(max(next_offset)) OVER (
           PARTITION BY consumer_group, msg_partition ORDER BY committed_at) AS from_offset,
       max(next_offset) AS to_offset
FROM offset_commits
GROUP BY consumer_group, msg_partition, committed_at
QUALIFY to_offset < from_offset
