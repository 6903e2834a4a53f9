SELECT message_date, tolerance_minutes, count(*) AS message_count,
       count(*) FILTER (behind > tolerance_minutes * 60000000::BIGINT) AS late_count,
       late_count / message_count AS late_share
FROM (
    SELECT (msg_timestamp AT TIME ZONE 'UTC')::DATE AS message_date,
           max(epoch_us(msg_timestamp)) OVER (PARTITION BY msg_partition ORDER BY msg_offset)
               - epoch_us(msg_timestamp) AS behind,
           unnest([1, 10, 60, 360, 1440, 4320]) AS tolerance_minutes
    FROM user_messages
)
GROUP BY message_date, tolerance_minutes
