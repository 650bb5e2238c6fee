SELECT ['both', 'channel', 'category', 'total'][grouping(use_chip, mcc) + 1] AS level,
    use_chip, mcc,
    count(*) FILTER (successful) AS transaction_count,
    count(errors) FILTER (clean) AS error_count,
    count(*) FILTER (fraud) AS fraud_count,
    count(DISTINCT user_id) AS user_count,
    100 * fraud_count / nullif(transaction_count + fraud_count, 0) AS fraud_rate
FROM history
WHERE clean OR fraud
GROUP BY CUBE (use_chip, mcc)
HAVING count(*) > 0
