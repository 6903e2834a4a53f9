SELECT location_country AS country, count(*) AS user_count, avg(dob_age) AS avg_age
FROM parsed_messages
GROUP BY ALL
