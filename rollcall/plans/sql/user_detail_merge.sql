WITH newest AS (
    SELECT position_id AS id, email, struct_pack(
        gender, name_title, name_first, name_last, location_street_number, location_street_name,
        location_city, location_country, dob_age, email, login_username, login_password,
        phone, registered_date, registered_age, coordinates_latitude, coordinates_longitude
    ) AS leaves
    FROM parsed_messages WHERE email <> ''
    QUALIFY row_number() OVER (
        PARTITION BY email ORDER BY msg_timestamp DESC, msg_partition DESC, msg_offset DESC
    ) = 1
), kept AS (
    SELECT id, email, struct_pack(*COLUMNS(* EXCLUDE (id))) AS leaves FROM user_detail
)
SELECT coalesce(kept.id, newest.id) AS id,
       CASE WHEN kept.id IS NULL THEN 'inserted'
            WHEN newest.id IS NOT NULL AND newest.leaves IS DISTINCT FROM kept.leaves THEN 'updated'
            ELSE 'kept' END AS merge_action,
       unnest(CASE WHEN newest.id IS NULL THEN kept.leaves ELSE newest.leaves END)
FROM kept FULL JOIN newest ON kept.email = newest.email
