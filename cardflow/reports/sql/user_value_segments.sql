WITH users AS (
    SELECT user_id, (max(max(transaction_date)) OVER () - max(transaction_date))::INT AS recency_days,
        count(*) AS transaction_count, round(coalesce(sum(amount), 0), 2) AS sum_usd,
        count(*) OVER () AS n
    FROM history
    WHERE successful AND user_id IS NOT NULL AND transaction_date IS NOT NULL
    GROUP BY user_id
)
SELECT * EXCLUDE (n),
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // n)::INT AS recency_score,
    (1 + 5 * (rank() OVER (ORDER BY transaction_count) - 1) // n)::INT AS frequency_score,
    (1 + 5 * (rank() OVER (ORDER BY sum_usd) - 1) // n)::INT AS spend_score
FROM users
