SELECT id, email, location_country, dob_age, copy_count
FROM (SELECT min(id) AS id, * EXCLUDE (id), count(*) AS copy_count FROM user_detail GROUP BY ALL)
