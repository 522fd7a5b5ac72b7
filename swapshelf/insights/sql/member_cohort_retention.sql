WITH cohorts AS (
    SELECT id AS user_id,
           date_trunc('month', registred_at)::DATE AS cohort_month,
           count(*) OVER (PARTITION BY date_trunc('month', registred_at)) AS cohort_size
    FROM users
)
SELECT cohort_month,
       date_diff('month', cohort_month, moved_at::DATE)::INTEGER AS months_since,
       count(DISTINCT user_id) AS active_members,
       cohort_size,
       count(DISTINCT user_id) / cohort_size AS retention
FROM cohorts
JOIN {{ledger/member_balance_history}} USING (user_id)
WHERE moved_at >= cohort_month
GROUP BY cohort_month, months_since, cohort_size
