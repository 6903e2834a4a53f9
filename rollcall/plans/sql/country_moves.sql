SELECT from_country, to_country, count(*) AS move_count, count(DISTINCT user_key) AS mover_count
FROM (
    SELECT user_key, lag(location_country) OVER w AS from_country, location_country AS to_country
    FROM parsed_messages
    WHERE user_key IS NOT NULL AND location_country IS NOT NULL
    WINDOW w AS (PARTITION BY user_key ORDER BY msg_timestamp, msg_partition, msg_offset)
)
WHERE from_country <> to_country
GROUP BY ALL
