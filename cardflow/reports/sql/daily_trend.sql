WITH used AS (
    SELECT * FROM history WHERE successful OR fraud
), calendar AS (
    SELECT unnest(generate_series(min(transaction_date), max(transaction_date), INTERVAL 1 DAY))::DATE
        AS transaction_date
    FROM used
), daily AS (
    SELECT transaction_date, count(*) FILTER (successful) AS transaction_count,
        coalesce(sum(vnd) FILTER (successful), 0) AS sum_amount,
        count(*) FILTER (fraud) AS fraud_count
    FROM calendar LEFT JOIN used USING (transaction_date)
    GROUP BY transaction_date
)
SELECT *, sum(sum_amount) OVER (ORDER BY transaction_date) AS cumulative_amount,
    100 * sum(fraud_count) OVER last_week
        / nullif(sum(transaction_count + fraud_count) OVER last_week, 0) AS fraud_rate_7d
FROM daily
WINDOW last_week AS (ORDER BY transaction_date ROWS 6 PRECEDING)
