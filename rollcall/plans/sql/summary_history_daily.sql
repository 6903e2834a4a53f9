SELECT summary_date, location_country AS country, count(*) FILTER (message_date = summary_date) AS added_count,
       count(*) AS user_count, avg(dob_age) AS avg_age
FROM (SELECT DISTINCT message_date AS summary_date FROM parsed_messages)
JOIN parsed_messages ON message_date <= summary_date
GROUP BY summary_date, country
