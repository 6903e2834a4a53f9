WITH documents AS (
    SELECT document_id AS row_key, email, location.country AS location_country,
           row(gender, name.title, name.first, name.last, location.street.number, location.street.name, location.city,
               location.country, dob.age, email, login.username, login.password, phone, registered.date,
               registered.age, coordinates.latitude, coordinates.longitude) AS record
    FROM user_documents
),
detail AS (
    SELECT id AS row_key, email, location_country, row(*COLUMNS(* EXCLUDE (id))) AS record FROM user_detail
)
SELECT 'user_documents' AS store_name, left(md5(min(row_key)), 24) AS row_id, email, location_country
FROM detail ANTI JOIN documents ON detail.record IS NOT DISTINCT FROM documents.record
GROUP BY record, email, location_country
UNION ALL
SELECT 'user_detail', md5(min(row_key))::UUID::VARCHAR, email, location_country
FROM documents ANTI JOIN detail ON detail.record IS NOT DISTINCT FROM documents.record
GROUP BY record, email, location_country
