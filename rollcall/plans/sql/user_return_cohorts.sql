WITH active AS (
    SELECT msg_key, (msg_timestamp AT TIME ZONE 'UTC')::DATE AS active_date,
           min(active_date) OVER (PARTITION BY msg_key) AS cohort_date
    FROM user_messages WHERE msg_key IS NOT NULL AND msg_value IS NOT NULL
)
SELECT cohort_date, (active_date - cohort_date)::INTEGER AS days_since, count(DISTINCT msg_key) AS active_users,
       cohort_users, count(DISTINCT msg_key) / cohort_users AS return_rate
FROM active
JOIN (SELECT cohort_date, count(DISTINCT msg_key) AS cohort_users FROM active GROUP BY ALL) USING (cohort_date)
GROUP BY cohort_date, days_since, cohort_users
