WITH sides AS (
    SELECT location_country AS country, dob_age AS age, true AS is_stored FROM user_detail
    UNION ALL SELECT location_country, dob_age, false FROM parsed_messages
), distances AS (
    SELECT x.country, abs(
        avg((sides.age <= x.age)::INTEGER) FILTER (is_stored)
        - avg((sides.age <= x.age)::INTEGER) FILTER (NOT is_stored)
    ) AS distance
    FROM (SELECT DISTINCT country, age FROM sides) x JOIN sides ON sides.country IS NOT DISTINCT FROM x.country
    GROUP BY x.country, x.age
)
SELECT country,
       count(*) FILTER (is_stored) / (SELECT greatest(count(*), 1) FROM user_detail) AS stored_share,
       count(*) FILTER (NOT is_stored) / (SELECT greatest(count(*), 1) FROM user_messages) AS log_share,
       (SELECT max(distance) FROM distances d WHERE d.country IS NOT DISTINCT FROM sides.country) AS age_distance
FROM sides
GROUP BY country
