SELECT location_country AS country, count(*) AS people_count, avg(dob_age) AS avg_age
FROM latest_profiles
GROUP BY ALL
