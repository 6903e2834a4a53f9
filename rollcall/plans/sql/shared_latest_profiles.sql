-- The last profile of each user who has not been deleted since.
SELECT * FROM parsed_messages
WHERE user_key IS NOT NULL AND (msg_value IS NULL OR doc IS NOT NULL)
QUALIFY doc IS NOT NULL AND row_number() OVER (
    PARTITION BY user_key ORDER BY msg_timestamp DESC, msg_partition DESC, msg_offset DESC
) = 1
