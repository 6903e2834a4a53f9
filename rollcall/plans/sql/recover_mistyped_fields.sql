SELECT msg_partition, msg_offset,
       doc ->> '$.login.uuid' AS login_uuid,
       doc ->> '$.location.street.number' AS street_number,
       nullif(regexp_replace(doc ->> '$.phone', '[^0-9]', '', 'g'), '') AS phone_digits,
       CASE WHEN regexp_full_match(doc ->> '$.dob.age', '[0-9]{1,3}')
            THEN (doc ->> '$.dob.age')::INTEGER ELSE dob_age END AS age,
       coalesce(
           CASE WHEN json_type(doc, '$.coordinates.latitude') = 'DOUBLE'
                  OR regexp_full_match(doc ->> '$.coordinates.latitude', '-?[0-9]+(\.[0-9]+)?')
                THEN (doc ->> '$.coordinates.latitude')::DOUBLE END,
           CASE WHEN json_type(doc, '$.location.coordinates.latitude') = 'DOUBLE'
                  OR regexp_full_match(doc ->> '$.location.coordinates.latitude', '-?[0-9]+(\.[0-9]+)?')
                THEN (doc ->> '$.location.coordinates.latitude')::DOUBLE END
       ) AS latitude,
       coalesce(
           CASE WHEN json_type(doc, '$.coordinates.longitude') = 'DOUBLE'
                  OR regexp_full_match(doc ->> '$.coordinates.longitude', '-?[0-9]+(\.[0-9]+)?')
                THEN (doc ->> '$.coordinates.longitude')::DOUBLE END,
           CASE WHEN json_type(doc, '$.location.coordinates.longitude') = 'DOUBLE'
                  OR regexp_full_match(doc ->> '$.location.coordinates.longitude', '-?[0-9]+(\.[0-9]+)?')
                THEN (doc ->> '$.location.coordinates.longitude')::DOUBLE END
       ) AS longitude
FROM parsed_messages
WHERE doc IS NOT NULL
