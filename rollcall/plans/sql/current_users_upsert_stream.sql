SELECT user_key, sent_at AS updated_at, email, name_first, name_last, location_city, location_country, dob_age
FROM latest_profiles
