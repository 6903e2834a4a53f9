SELECT msg_partition,
       CASE WHEN expected IS NULL THEN 'unverifiable'
            WHEN user_key IS NULL THEN 'key_missing'
            WHEN user_key = expected THEN 'key_matches'
            ELSE 'key_differs' END AS verdict,
       count(*) AS message_count
FROM (SELECT *, (doc ->> '$.login.uuid') || email AS expected FROM parsed_messages)
GROUP BY ALL
