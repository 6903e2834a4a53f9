SELECT window_start AT TIME ZONE 'UTC' AS window_start, location_country AS country,
       count(*) AS user_count, avg(dob_age) AS avg_age
FROM (
    SELECT *, date_trunc('hour', sent_at) AS window_start,
           max(sent_at) OVER (PARTITION BY msg_partition ORDER BY msg_offset) AS high_mark
    FROM parsed_messages
)
WHERE high_mark < window_start + INTERVAL 3 HOURS
  AND window_start + INTERVAL 3 HOURS <= ALL (SELECT max(sent_at) FROM parsed_messages GROUP BY msg_partition)
GROUP BY ALL
