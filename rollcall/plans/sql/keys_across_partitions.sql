SELECT decode(msg_key) AS user_key, count(*) AS partition_count,
       first(msg_partition ORDER BY messages DESC, msg_partition) AS main_partition,
       sum(messages)::BIGINT AS message_count, (sum(messages) - max(messages))::BIGINT AS stray_count
FROM (SELECT msg_key, msg_partition, count(*) AS messages FROM user_messages WHERE msg_key IS NOT NULL GROUP BY ALL)
GROUP BY msg_key
HAVING count(*) > 1
