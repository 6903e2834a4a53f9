WITH marks AS (
    SELECT sink_name, msg_partition,
           max(next_offset) FILTER (committed_at IS NOT NULL) AS committed_offset,
           max(next_offset) FILTER (committed_at IS NULL) AS planned_offset
    FROM sink_positions GROUP BY ALL
), owed AS (
    SELECT *, coalesce(msg_offset >= committed_offset, true) AS waiting
    FROM (SELECT *, unnest((SELECT list(DISTINCT sink_name) FROM marks)) AS sink_name FROM user_messages)
    LEFT JOIN marks USING (sink_name, msg_partition)
)
SELECT sink_name, msg_partition, committed_offset, count(*) FILTER (waiting) AS backlog_count,
       min(msg_timestamp AT TIME ZONE 'UTC') FILTER (waiting) AS oldest_waiting,
       count(*) FILTER (waiting AND msg_offset < planned_offset) AS replay_count
FROM owed
GROUP BY ALL
