SELECT (msg_timestamp AT TIME ZONE 'UTC')::DATE AS message_date, msg_partition, count(*) AS message_count,
       coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS value_bytes,
       min(msg_offset) AS first_offset, max(msg_offset) AS last_offset
FROM user_messages
GROUP BY ALL
