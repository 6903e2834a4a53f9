SELECT msg_partition, msg_offset, msg_timestamp AT TIME ZONE 'UTC' AS msg_timestamp,
       behind // 1000000 AS late_seconds
FROM (
    SELECT *, max(epoch_us(msg_timestamp)) OVER (PARTITION BY msg_partition ORDER BY msg_offset)
                  - epoch_us(msg_timestamp) AS behind
    FROM user_messages
)
WHERE behind > 3600000000
