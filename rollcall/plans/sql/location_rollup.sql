SELECT 'city' AS rollup_level, location.country AS country, location.city AS city, count(*) AS user_count,
       avg(dob.age) AS avg_age
FROM user_documents GROUP BY ALL
UNION ALL SELECT 'country', location.country, NULL, count(*), avg(dob.age) FROM user_documents GROUP BY 2
UNION ALL SELECT 'total', NULL, NULL, count(*), avg(dob.age) FROM user_documents
