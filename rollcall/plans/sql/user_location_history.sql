WITH events AS (
    SELECT user_key, sent_at, location_country AS country, location_city AS city, msg_value IS NULL AS deleted,
           row_number() OVER w AS step, count(*) OVER (PARTITION BY user_key) AS steps,
           lag(msg_value) OVER w IS NULL OR msg_value IS NULL
               OR location_country IS DISTINCT FROM lag(location_country) OVER w
               OR location_city IS DISTINCT FROM lag(location_city) OVER w AS is_turn
    FROM parsed_messages
    WHERE user_key IS NOT NULL AND (msg_value IS NULL OR doc IS NOT NULL)
    WINDOW w AS (PARTITION BY user_key ORDER BY msg_timestamp, msg_partition, msg_offset)
)
SELECT user_key, (count(*) FILTER (NOT deleted) OVER w)::INTEGER AS version_number, country, city,
       sent_at AS valid_from, lead(sent_at) OVER w AS valid_to,
       coalesce(lead(step) OVER w, steps + 1) - step AS message_count
FROM events
WHERE is_turn
WINDOW w AS (PARTITION BY user_key ORDER BY step)
QUALIFY NOT deleted
