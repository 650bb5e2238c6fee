WITH monthly AS (
    SELECT merchant_name, date_trunc('month', transaction_date)::DATE AS month_start,
        count(*) AS transaction_count, round(coalesce(sum(vnd), 0)) AS sum_amount
    FROM history
    WHERE successful AND merchant_name IS NOT NULL AND transaction_date IS NOT NULL
    GROUP BY ALL
)
SELECT m.*, p.sum_amount AS previous_amount, y.sum_amount AS year_ago_amount,
    CASE WHEN p.sum_amount > 0 THEN m.sum_amount / p.sum_amount END AS growth
FROM monthly m
LEFT JOIN monthly p
    ON p.merchant_name = m.merchant_name AND p.month_start = m.month_start - INTERVAL 1 MONTH
LEFT JOIN monthly y
    ON y.merchant_name = m.merchant_name AND y.month_start = m.month_start - INTERVAL 1 YEAR
