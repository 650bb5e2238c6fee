WITH grid AS (
    SELECT dayname(DATE '2001-01-01' + (i // 24)::INT) AS day_of_week, (i % 24)::INT AS "hour"
    FROM range(168) hours(i)
)
SELECT day_of_week, "hour", count(*) FILTER (successful) AS transaction_count,
    avg(vnd) FILTER (successful) AS mean_amount, count(*) FILTER (fraud) AS fraud_count,
    100 * fraud_count / nullif(transaction_count + fraud_count, 0) AS fraud_rate
FROM grid LEFT JOIN history USING (day_of_week, "hour")
GROUP BY day_of_week, "hour"
