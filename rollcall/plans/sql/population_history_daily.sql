-- Takes a census at the end of every day, and compares it with that of the day before.
WITH days AS (
    SELECT unnest(generate_series(min(message_date), max(message_date), INTERVAL 1 DAY))::DATE AS day
    FROM parsed_messages
),
census AS (
    SELECT day, user_key, location_country AS country
    FROM days JOIN parsed_messages ON message_date <= day
    WHERE user_key IS NOT NULL AND (msg_value IS NULL OR doc IS NOT NULL)
    QUALIFY doc IS NOT NULL AND row_number() OVER (
        PARTITION BY day, user_key ORDER BY msg_timestamp DESC, msg_partition DESC, msg_offset DESC
    ) = 1
),
compared AS (
    SELECT day, country, user_key, bool_or(is_today) AS today, bool_or(NOT is_today) AS yesterday
    FROM (
        SELECT *, true AS is_today FROM census
        UNION ALL SELECT * REPLACE (day + 1 AS day), false FROM census
    ) SEMI JOIN days USING (day)
    GROUP BY ALL
)
SELECT day AS population_date, country, count(*) FILTER (NOT yesterday) AS arrived_count,
       count(*) FILTER (NOT today) AS left_count, count(*) FILTER (today) AS people_count
FROM compared
GROUP BY day, country
HAVING arrived_count + left_count > 0
