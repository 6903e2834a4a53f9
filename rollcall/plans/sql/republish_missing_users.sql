SELECT response_id, result_index, message_key, fetched_at AT TIME ZONE 'UTC' AS fetched_at
FROM fetched_users u
WHERE message_key IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM user_messages
    WHERE msg_key = encode(u.message_key) AND msg_value IS NOT NULL
      AND msg_timestamp BETWEEN u.fetched_at AND u.fetched_at + INTERVAL 2 HOUR
)
