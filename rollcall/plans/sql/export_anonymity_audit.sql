SELECT location_country AS country, gender, dob_age,
       count(DISTINCT nullif(lower(trim(email, ' ')), '')) AS people_count, count(*) AS row_count
FROM user_detail
GROUP BY ALL
HAVING people_count < 5
