SELECT time_bucket(INTERVAL 5 MINUTE, msg_timestamp AT TIME ZONE 'UTC') - to_minutes(back) AS window_start,
       msg_partition, count(*) AS message_count, count(*) - count(msg_value) AS tombstone_count,
       coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS value_bytes
FROM (SELECT *, unnest([0, 5, 10]) AS back FROM user_messages)
GROUP BY ALL
