SELECT document_id,
       gender,
       name.title AS name_title,
       name.first AS name_first,
       name.last AS name_last,
       location.street.number AS location_street_number,
       location.street.name AS location_street_name,
       location.city AS location_city,
       location.country AS location_country,
       dob.age AS dob_age,
       email,
       login.username AS login_username,
       phone,
       registered.date AS registered_date,
       registered.age AS registered_age,
       coordinates.latitude AS coordinates_latitude,
       coordinates.longitude AS coordinates_longitude
FROM user_documents
