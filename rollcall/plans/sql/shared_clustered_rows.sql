-- Every detail row's id, with the smallest id that it is linked to and the size of that cluster.
WITH RECURSIVE claims AS (
    SELECT id, unnest([
        'e' || nullif(lower(trim(email, ' ')), ''), 'u' || nullif(login_username, ''), 'p' || nullif(phone, 0)
    ]) AS link
    FROM user_detail
), spokes AS (
    SELECT id, min(id) OVER (PARTITION BY link) AS hub FROM claims WHERE link IS NOT NULL
), edges(a, b) AS (
    SELECT id, hub FROM spokes UNION SELECT hub, id FROM spokes
), reach(id, origin) AS (
    SELECT id, id FROM user_detail
    UNION SELECT b, origin FROM reach JOIN edges ON a = id WHERE origin < b
)
SELECT id, min(origin) AS cluster_id, count(*) OVER (PARTITION BY min(origin)) AS cluster_size
FROM reach
GROUP BY id
