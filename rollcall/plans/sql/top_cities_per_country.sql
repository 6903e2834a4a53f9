SELECT location_country AS country,
       row_number() OVER (PARTITION BY location_country ORDER BY count(*) DESC, location_city)::INTEGER AS city_rank,
       location_city AS city, count(*) AS user_count,
       count(*) / sum(count(*)) OVER (PARTITION BY location_country) AS country_share, avg(dob_age) AS avg_age
FROM user_detail
WHERE location_country IS NOT NULL AND location_city IS NOT NULL
GROUP BY location_country, location_city
QUALIFY city_rank <= 5
