-- Every message with its key as text, its value as `doc` if that is a JSON object, and the leaves.
SELECT *,
{user_leaves}
FROM (
    SELECT *, decode(msg_key) AS user_key,
           msg_timestamp AT TIME ZONE 'UTC' AS sent_at,
           (msg_timestamp AT TIME ZONE 'UTC')::DATE AS message_date,
           md5(topic || ':' || msg_partition || ':' || msg_offset)::UUID::VARCHAR AS position_id,
           CASE WHEN try(json_type(value_text)) = 'OBJECT' THEN value_text END AS doc
    FROM (SELECT *, decode(msg_value, 'replace') AS value_text FROM user_messages)
)
