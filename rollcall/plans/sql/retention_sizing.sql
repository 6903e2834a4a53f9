WITH sized AS (
    SELECT msg_partition, epoch_us(msg_timestamp) // 3600000000 AS hour, coalesce(octet_length(msg_value), 0) AS size,
           unnest([24, 72, 168]) AS retention_hours
    FROM user_messages
)
SELECT retention_hours, msg_partition, max(messages) AS peak_messages, max(bytes)::BIGINT AS peak_bytes
FROM (
    SELECT *, count(*) OVER w AS messages, sum(size) OVER w AS bytes
    FROM sized
    WINDOW w AS (PARTITION BY retention_hours, msg_partition ORDER BY hour RANGE retention_hours - 1 PRECEDING)
)
GROUP BY ALL
