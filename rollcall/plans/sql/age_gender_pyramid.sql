SELECT country, age_band, count(*) FILTER (gender = 'female') AS female_count,
       count(*) FILTER (gender = 'male') AS male_count,
       count(*) FILTER (gender IS NULL OR gender NOT IN ('female', 'male')) AS other_count,
       count(*) / sum(count(*)) OVER (PARTITION BY country) AS band_share
FROM (
    SELECT location_country AS country, lower(trim(gender, ' ')) AS gender,
           CASE WHEN dob_age BETWEEN 0 AND 120 THEN dob_age // 10 * 10 END AS age_band
    FROM user_detail
)
GROUP BY country, age_band
