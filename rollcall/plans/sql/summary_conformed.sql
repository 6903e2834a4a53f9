SELECT location.country AS country, count(*)::INTEGER AS user_count, avg(dob.age) AS avg_age
FROM user_documents
GROUP BY ALL
