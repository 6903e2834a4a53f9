SELECT response_id, result_index, msg_partition, msg_offset,
       (epoch_us(msg_timestamp) - epoch_us(fetched_at)) // 1000 AS delay_ms
FROM fetched_users JOIN user_messages ON msg_key = encode(message_key)
WHERE msg_value IS NOT NULL AND epoch_us(msg_timestamp) - epoch_us(fetched_at) BETWEEN 0 AND 600000000
