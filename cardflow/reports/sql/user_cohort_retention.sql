WITH payments AS (
    SELECT user_id, transaction_date,
        date_trunc('month', min(transaction_date) OVER (PARTITION BY user_id))::DATE AS cohort_month
    FROM history
    WHERE successful AND user_id IS NOT NULL AND transaction_date IS NOT NULL
), cohorts AS (
    SELECT cohort_month, count(DISTINCT user_id) AS cohort_users FROM payments GROUP BY cohort_month
)
SELECT cohort_month, date_diff('month', cohort_month, transaction_date)::INT AS months_since,
    count(DISTINCT user_id) AS active_users, cohort_users, active_users / cohort_users AS retention
FROM payments JOIN cohorts USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_users
