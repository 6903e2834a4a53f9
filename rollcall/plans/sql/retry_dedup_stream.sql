SELECT location_country AS country, count(*) AS user_count, avg(dob_age) AS avg_age
FROM (SELECT DISTINCT msg_key, msg_value, msg_timestamp, location_country, dob_age FROM parsed_messages)
GROUP BY ALL
