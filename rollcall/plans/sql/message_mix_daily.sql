SELECT message_date, message_kind, count(*) AS message_count,
       coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS value_bytes
FROM (
    SELECT msg_value, message_date,
           CASE WHEN is_junk THEN 'junk'
                WHEN msg_key IS NULL THEN 'no_key'
                WHEN row_number() OVER w > 1 AND msg_value IS NOT DISTINCT FROM lag(msg_value) OVER w
                THEN if(msg_timestamp = lag(msg_timestamp) OVER w, 'retry', 'resend')
                WHEN msg_value IS NULL THEN 'deletion'
                WHEN lag(msg_value) OVER w IS NULL THEN 'sign_up'
                ELSE 'change' END AS message_kind
    FROM (SELECT *, msg_value IS NOT NULL AND doc IS NULL AS is_junk FROM parsed_messages)
    WINDOW w AS (PARTITION BY msg_key, is_junk ORDER BY msg_timestamp, msg_partition, msg_offset)
)
GROUP BY ALL
