SELECT msg_partition, msg_offset, field_path, user_key, lag(new_value) OVER w AS old_value, new_value
FROM (
    SELECT msg_partition, msg_offset, user_key,
           unnest(['name.last', 'location.city', 'location.country', 'dob.age', 'phone']) AS field_path,
           unnest([name_last, location_city, location_country, dob_age::VARCHAR, phone::VARCHAR]) AS new_value
    FROM parsed_messages
    WHERE user_key IS NOT NULL AND doc IS NOT NULL
)
WINDOW w AS (PARTITION BY user_key, msg_partition, field_path ORDER BY msg_offset)
QUALIFY row_number() OVER w > 1 AND old_value IS DISTINCT FROM new_value
