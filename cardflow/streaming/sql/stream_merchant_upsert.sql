SELECT merchant_name, count(*) FILTER (successful) AS transaction_count,
    coalesce(sum(vnd) FILTER (successful), 0) AS sum_amount,
    100 * count(*) FILTER (fraud) / count(*) AS fraud_rate,
    count(*) FILTER (successful AND vnd > 5000000) AS count_big_amount
FROM feed
WHERE (successful OR fraud) AND merchant_name IS NOT NULL
GROUP BY merchant_name
HAVING transaction_count > 0
