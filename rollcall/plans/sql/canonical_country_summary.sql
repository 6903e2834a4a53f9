SELECT first(spelling ORDER BY uses DESC, location_country) AS country,
       count(DISTINCT [location_country]) AS spelling_count, count(*) AS user_count, avg(dob_age) AS avg_age
FROM (
    SELECT location_country, dob_age, nullif(trim(location_country, ' '), '') AS spelling,
           count(*) OVER (PARTITION BY location_country) AS uses
    FROM parsed_messages
)
GROUP BY lower(nfc_normalize(spelling))
