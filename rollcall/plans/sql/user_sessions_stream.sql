WITH paused AS (
    SELECT decode(msg_key) AS user_key, msg_timestamp AT TIME ZONE 'UTC' AS sent_at,
           epoch_us(msg_timestamp)
               - epoch_us(lag(msg_timestamp) OVER (PARTITION BY msg_key ORDER BY msg_timestamp)) AS pause
    FROM user_messages WHERE msg_key IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (pause > 1800000000) OVER (PARTITION BY user_key ORDER BY sent_at) AS burst
    FROM paused
)
SELECT user_key, min(sent_at) AS first_seen, max(sent_at) AS last_seen, count(*) AS message_count
FROM numbered
GROUP BY user_key, burst
