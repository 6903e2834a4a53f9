SELECT location_country AS country, count(*) AS user_count, count(dob_age) AS age_count, avg(dob_age) AS avg_age
FROM (
    SELECT location_country, dob_age FROM user_detail
    UNION ALL SELECT location_country, dob_age FROM parsed_messages
)
GROUP BY ALL
