SELECT row_number() OVER (ORDER BY count(*) DESC, location_country NULLS LAST)::INTEGER AS country_rank,
       location_country AS country, count(*) AS user_count, avg(dob_age) AS avg_age
FROM parsed_messages
GROUP BY location_country
