SELECT msg_partition, msg_offset,
       CASE WHEN msg_value IS NULL THEN 'null_value'
            WHEN doc IS NULL THEN 'not_object'
            WHEN coalesce(trim(location_country, ' '), '') = '' THEN 'no_country'
            WHEN dob_age IS NULL THEN 'no_age'
            WHEN dob_age NOT BETWEEN 0 AND 120 THEN 'age_out_of_range' END AS reason,
       octet_length(msg_value)::INTEGER AS value_bytes
FROM parsed_messages
WHERE reason IS NOT NULL
