WITH dated AS (
    SELECT location.country AS country,
           CASE WHEN regexp_matches(registered.date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') AND registered.date >= '0001'
                THEN try_cast(left(registered.date, 10) AS DATE) END AS registered_on
    FROM user_documents
), months AS (
    SELECT country, date_trunc('month', registered_on)::DATE AS registered_month, count(*) AS user_count
    FROM dated GROUP BY ALL
)
SELECT *, (
    SELECT sum(user_count)::BIGINT FROM months earlier
    WHERE earlier.country IS NOT DISTINCT FROM months.country
      AND earlier.registered_month <= months.registered_month
) AS running_count
FROM months
