SELECT claim_type, lower(trim(claimed, ' ')) AS claim_value, count(DISTINCT account) AS account_count,
       count(*) AS message_count
FROM (
    SELECT doc ->> '$.login.uuid' AS account, unnest(['email', 'username']) AS claim_type,
           unnest([email, login_username]) AS claimed
    FROM parsed_messages
)
WHERE account IS NOT NULL AND trim(claimed, ' ') <> ''
GROUP BY ALL
HAVING account_count > 1
