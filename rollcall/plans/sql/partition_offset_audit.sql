SELECT msg_partition, count(*) AS message_count, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
       count(*) FILTER (gap > 0) AS gap_count, sum(gap)::BIGINT AS missing_offsets, max(gap) AS longest_gap
FROM (
    SELECT *, coalesce(msg_offset - lag(msg_offset) OVER w - 1, 0) AS gap
    FROM user_messages WINDOW w AS (PARTITION BY msg_partition ORDER BY msg_offset)
)
GROUP BY ALL
