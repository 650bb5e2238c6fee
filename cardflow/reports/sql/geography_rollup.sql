SELECT
    CASE grouping(merchant_state, merchant_city, zip)
        WHEN 0 THEN 'zip' WHEN 1 THEN 'city' WHEN 3 THEN 'state' ELSE 'total' END AS level,
    merchant_state, merchant_city, zip,
    count(*) FILTER (successful) AS transaction_count,
    coalesce(sum(vnd) FILTER (successful), 0) AS sum_amount,
    count(*) FILTER (fraud) AS fraud_count,
    100 * fraud_count / count(*) AS fraud_rate
FROM history
WHERE successful OR fraud
GROUP BY ROLLUP (merchant_state, merchant_city, zip)
HAVING count(*) > 0
