WITH counted AS (
    SELECT * EXCLUDE (is_document), count(*) FILTER (is_document) AS a, count(*) FILTER (NOT is_document) AS b
    FROM (
        SELECT false AS is_document, * EXCLUDE (id) FROM user_detail
        UNION ALL
        SELECT true, gender, name.title, name.first, name.last, location.street.number, location.street.name,
               location.city, location.country, dob.age, email, login.username,
               login.password, phone, registered.date, registered.age,
               coordinates.latitude, coordinates.longitude
        FROM user_documents
    )
    GROUP BY ALL
)
SELECT location_country AS country, sum(least(a, b))::BIGINT AS matched_rows,
       sum(a - least(a, b))::BIGINT AS only_in_documents, sum(b - least(a, b))::BIGINT AS only_in_detail
FROM counted
GROUP BY ALL
