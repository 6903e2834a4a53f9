SELECT msg_partition, msg_offset,
       gender, name_title, name_first, name_last, location_street_number, location_street_name,
       location_city, location_country, dob_age, email, login_username, login_password,
       phone, registered_date, registered_age, coordinates_latitude, coordinates_longitude
FROM parsed_messages
