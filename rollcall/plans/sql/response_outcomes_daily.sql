SELECT (fetched_at AT TIME ZONE 'UTC')::DATE AS fetch_date,
       CASE WHEN status IS NULL THEN 'no_response'
            WHEN status >= 400 THEN 'http_error'
            WHEN try(json_type(body)) IS DISTINCT FROM 'OBJECT' THEN 'not_object'
            WHEN users IS NULL THEN 'no_users'
            ELSE 'usable' END AS outcome,
       count(*) AS response_count, coalesce(sum(users), 0)::BIGINT AS user_count
FROM (SELECT DISTINCT * FROM api_responses)
LEFT JOIN (SELECT response_id, count(*) AS users FROM fetched_users GROUP BY ALL) USING (response_id)
GROUP BY ALL
