SELECT location_country AS country, count(*) AS age_count, min(dob_age) AS min_age,
       quantile_cont(dob_age, 0.25) AS p25_age, quantile_cont(dob_age, 0.5) AS median_age,
       quantile_cont(dob_age, 0.75) AS p75_age, max(dob_age) AS max_age, avg(dob_age) AS avg_age,
       stddev_samp(dob_age) AS stddev_age
FROM user_detail
WHERE dob_age IS NOT NULL
GROUP BY ALL
