SELECT gender,
       CASE WHEN json_type(doc, '$.name') = 'OBJECT'
            THEN {'title': name_title, 'first': name_first, 'last': name_last} END AS name,
       CASE WHEN json_type(doc, '$.location') = 'OBJECT' THEN {
           'street': CASE WHEN json_type(doc, '$.location.street') = 'OBJECT'
                          THEN {'number': location_street_number, 'name': location_street_name} END,
           'city': location_city,
           'country': location_country
       } END AS location,
       CASE WHEN json_type(doc, '$.dob') = 'OBJECT' THEN {'age': dob_age} END AS dob,
       email,
       CASE WHEN json_type(doc, '$.login') = 'OBJECT'
            THEN {'username': login_username, 'password': login_password} END AS login,
       phone,
       CASE WHEN json_type(doc, '$.registered') = 'OBJECT'
            THEN {'date': registered_date, 'age': registered_age} END AS registered,
       CASE WHEN json_type(doc, '$.coordinates') = 'OBJECT'
            THEN {'latitude': coordinates_latitude, 'longitude': coordinates_longitude} END AS coordinates
FROM parsed_messages
