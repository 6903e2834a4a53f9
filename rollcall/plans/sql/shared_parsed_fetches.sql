-- Every fetched user with the leaves.
SELECT *,
{user_leaves}
FROM fetched_users
