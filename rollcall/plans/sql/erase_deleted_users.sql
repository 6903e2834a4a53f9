WITH erased AS (
    SELECT nullif(lower(trim(substr(decode(msg_key), 37), ' ')), '') AS folded
    FROM user_messages WHERE msg_key IS NOT NULL
    QUALIFY msg_value IS NULL AND row_number() OVER (
        PARTITION BY msg_key ORDER BY msg_timestamp DESC, msg_partition DESC, msg_offset DESC
    ) = 1
)
SELECT * FROM (
    SELECT 'user_documents' AS store_name, document_id AS row_id, email FROM user_documents
    UNION ALL SELECT 'user_detail', id, email FROM user_detail
)
ANTI JOIN erased ON folded = lower(trim(email, ' '))
