-- The leaves of the user record in the JSON object `doc`.
doc ->> '$.gender' AS gender,
doc ->> '$.name.title' AS name_title,
doc ->> '$.name.first' AS name_first,
doc ->> '$.name.last' AS name_last,
CASE WHEN json_type(doc, '$.location.street.number') IN ('BIGINT', 'UBIGINT')
     THEN try_cast(doc ->> '$.location.street.number' AS INTEGER) END AS location_street_number,
doc ->> '$.location.street.name' AS location_street_name,
doc ->> '$.location.city' AS location_city,
doc ->> '$.location.country' AS location_country,
CASE WHEN json_type(doc, '$.dob.age') IN ('BIGINT', 'UBIGINT')
     THEN try_cast(doc ->> '$.dob.age' AS INTEGER) END AS dob_age,
doc ->> '$.email' AS email,
doc ->> '$.login.username' AS login_username,
doc ->> '$.login.password' AS login_password,
CASE WHEN json_type(doc, '$.phone') IN ('BIGINT', 'UBIGINT')
     THEN try_cast(doc ->> '$.phone' AS INTEGER) END AS phone,
doc ->> '$.registered.date' AS registered_date,
CASE WHEN json_type(doc, '$.registered.age') IN ('BIGINT', 'UBIGINT')
     THEN try_cast(doc ->> '$.registered.age' AS INTEGER) END AS registered_age,
CASE WHEN json_type(doc, '$.coordinates.latitude') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
     THEN try_cast(doc ->> '$.coordinates.latitude' AS DOUBLE) END AS coordinates_latitude,
CASE WHEN json_type(doc, '$.coordinates.longitude') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
     THEN try_cast(doc ->> '$.coordinates.longitude' AS DOUBLE) END AS coordinates_longitude
