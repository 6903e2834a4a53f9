WITH RECURSIVE members AS (
    SELECT position_id, sent_at, NULL::VARCHAR AS field_path, doc::JSON AS member
    FROM parsed_messages WHERE doc IS NOT NULL
    UNION ALL
    SELECT position_id, sent_at, concat_ws('.', field_path, entry.key), entry.value
    FROM (
        SELECT *, unnest(map_entries(try_cast(member AS MAP(VARCHAR, JSON)))) AS entry
        FROM members WHERE json_type(member) = 'OBJECT'
    )
)
SELECT field_path,
       CASE coalesce(json_type(member), 'NULL')
            WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' WHEN 'VARCHAR' THEN 'string'
            WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null' ELSE 'number' END AS json_type,
       field_path IN (
               'name', 'location', 'location.street', 'dob', 'login', 'registered', 'coordinates',
               'gender', 'name.title', 'name.first', 'name.last', 'location.street.number',
               'location.street.name', 'location.city', 'location.country', 'dob.age',
               'email', 'login.username', 'login.password', 'phone', 'registered.date',
               'registered.age', 'coordinates.latitude', 'coordinates.longitude'
       ) AS declared,
       count(DISTINCT position_id) AS message_count, min(sent_at) AS first_seen, max(sent_at) AS last_seen
FROM members WHERE field_path IS NOT NULL
GROUP BY ALL
