WITH checked AS (
    SELECT *,
           CASE WHEN regexp_matches(registered_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') AND registered_date >= '0001'
                THEN try_cast(left(registered_date, 10) AS DATE) END AS registered_on,
           list_count(list_value(UNPACK(COLUMNS(* EXCLUDE (id))::VARCHAR))) AS filled
    FROM user_detail
)
SELECT id, 'empty_row' AS rule_name FROM checked WHERE filled = 0
UNION ALL SELECT id, 'bad_email' FROM checked
    WHERE email LIKE '% %' OR email NOT LIKE '_%@%_' OR email LIKE '%@%@%'
UNION ALL SELECT id, 'bad_age' FROM checked WHERE dob_age < 0 OR dob_age > 120
UNION ALL SELECT id, 'bad_date' FROM checked WHERE registered_date IS NOT NULL AND registered_on IS NULL
UNION ALL SELECT id, 'registered_before_birth' FROM checked WHERE registered_age > dob_age
UNION ALL SELECT id, 'bad_coordinates' FROM checked
    WHERE (coordinates_latitude IS NULL) <> (coordinates_longitude IS NULL)
       OR isnan(coordinates_latitude) OR isnan(coordinates_longitude)
       OR abs(coordinates_latitude) > 90 OR abs(coordinates_longitude) > 180
