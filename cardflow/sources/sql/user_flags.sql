-- Each reported user's counts, busiest week and flags.
WITH weekly AS (
    SELECT *, count(amount) FILTER (clean) OVER (
        PARTITION BY user_id ORDER BY transaction_date RANGE INTERVAL 6 DAYS PRECEDING) AS in_week
    FROM reported
    WHERE (clean OR fraud) AND user_id IS NOT NULL
), users AS (
    SELECT user_id,
        count(*) FILTER (clean) AS clean_count,
        count(errors) FILTER (clean) AS error_count,
        count(*) FILTER (fraud) AS fraud_count,
        max(in_week) AS current_transactions_7d,
        max(transaction_date) AS last_date
    FROM weekly
    GROUP BY user_id
)
SELECT *,
    avg(error_count) OVER () AS mean_errors,
    avg(fraud_count) OVER () AS mean_frauds,
    current_transactions_7d >= 5 AS is_high_volume_7d,
    error_count > mean_errors AS error_beyond_avg,
    fraud_count > mean_frauds AS fraud_beyond_avg
FROM users
