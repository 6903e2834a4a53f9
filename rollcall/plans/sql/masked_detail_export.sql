SELECT id, location_country AS country, gender, dob_age,
       sha256('export-1:' || nullif(lower(trim(email, ' ')), '')) AS email_hash
FROM user_detail
