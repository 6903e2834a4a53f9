SELECT location_country AS country, location_city AS city, count(*) AS user_count, avg(dob_age) AS avg_age
FROM parsed_messages
GROUP BY ALL
