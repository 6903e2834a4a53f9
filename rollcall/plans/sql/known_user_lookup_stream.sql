SELECT msg_partition, msg_offset, count(d.id) AS stored_rows,
       CASE WHEN coalesce(trim(m.email, ' '), '') = '' THEN 'no_email'
            WHEN count(d.id) = 0 THEN 'new'
            WHEN bool_or(d.location_country IS NOT DISTINCT FROM m.location_country) THEN 'known_same_country'
            ELSE 'known_other_country' END AS user_status
FROM parsed_messages m
LEFT JOIN user_detail d ON nullif(lower(trim(m.email, ' ')), '') = lower(trim(d.email, ' '))
GROUP BY msg_partition, msg_offset, m.email
