SELECT country, count(*) AS message_count, avg(dob_age) AS message_avg_age,
       count(DISTINCT msg_key) AS people_count,
       avg(dob_age) FILTER (msg_key IS NOT NULL AND by_age = 1) AS people_avg_age
FROM (
    SELECT location_country AS country, msg_key, dob_age,
           row_number() OVER (PARTITION BY location_country, msg_key ORDER BY dob_age DESC NULLS LAST) AS by_age
    FROM parsed_messages
)
GROUP BY ALL
