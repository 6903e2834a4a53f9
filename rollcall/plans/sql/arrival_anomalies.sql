WITH counted AS (
    SELECT date_trunc('hour', msg_timestamp AT TIME ZONE 'UTC') AS hour_start, count(*) AS messages
    FROM user_messages GROUP BY ALL
), every_hour AS (
    SELECT hour_start, coalesce(messages, 0) AS message_count
    FROM (SELECT unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR)) FROM counted)
        AS hours(hour_start)
    LEFT JOIN counted USING (hour_start)
)
SELECT *, median(message_count) OVER (PARTITION BY hour(hour_start)) AS typical_count,
       CASE WHEN typical_count = 0 THEN 'normal'
            WHEN 10 * message_count < typical_count THEN 'outage'
            WHEN message_count > 2.5 * typical_count THEN 'burst'
            ELSE 'normal' END AS verdict
FROM every_hour
