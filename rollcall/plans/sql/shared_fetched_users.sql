-- Every object in the results of a usable response, as `doc`.
SELECT *, (doc ->> '$.login.uuid') || (doc ->> '$.email') AS message_key
FROM (
    SELECT response_id, fetched_at, unnest(range(len(results)))::INTEGER AS result_index, unnest(results) AS doc
    FROM (
        SELECT response_id, fetched_at, try(json_extract(body, '$.results[*]')) AS results
        FROM (SELECT DISTINCT * FROM api_responses)
        WHERE status < 400
    )
)
WHERE json_type(doc) = 'OBJECT'
