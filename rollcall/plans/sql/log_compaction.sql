SELECT msg_partition, count(*) AS message_count, coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS value_bytes,
       count(*) FILTER (kept) AS kept_count, count(*) FILTER (kept AND msg_value IS NULL) AS kept_deletions,
       coalesce(sum(octet_length(msg_value)) FILTER (kept), 0)::BIGINT AS kept_bytes
FROM (
    SELECT *, msg_key IS NULL OR (
        msg_offset = max(msg_offset) OVER (PARTITION BY msg_key, msg_partition)
        AND (msg_value IS NOT NULL OR msg_timestamp >= max(msg_timestamp) OVER () - INTERVAL 24 HOUR)
    ) AS kept
    FROM user_messages
)
GROUP BY msg_partition
