WITH deleted AS (
    SELECT user_key FROM parsed_messages WHERE user_key IS NOT NULL
    QUALIFY msg_value IS NULL AND row_number() OVER (
        PARTITION BY user_key ORDER BY msg_timestamp DESC, msg_partition DESC, msg_offset DESC) = 1
)
SELECT msg_partition, count(*) AS message_count, coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS value_bytes,
       count(*) FILTER (kept) AS kept_count, count(*) FILTER (kept AND msg_value IS NULL) AS kept_deletions,
       coalesce(sum(octet_length(msg_value)) FILTER (kept), 0)::BIGINT AS kept_bytes
FROM (
    SELECT *, NOT coalesce(user_key IN (FROM deleted), false)
              AND NOT coalesce((doc ->> '$.login.uuid') || email IN (FROM deleted), false) AS kept
    FROM parsed_messages
)
GROUP BY msg_partition
