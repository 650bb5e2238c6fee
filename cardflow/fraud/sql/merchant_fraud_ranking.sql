WITH counts AS (
    SELECT merchant_name, count(*) FILTER (successful) AS transaction_count,
        count(*) FILTER (fraud) AS fraud_count, count(*) AS n, fraud_count / n AS p,
        1.96::DOUBLE AS z
    FROM history
    WHERE (successful OR fraud) AND merchant_name IS NOT NULL
    GROUP BY merchant_name
    HAVING fraud_count > 0
)
SELECT merchant_name, transaction_count, fraud_count, 100 * p AS fraud_rate,
    100 * (p + z * z / (2 * n) - z * sqrt(p * (1 - p) / n + z * z / (4 * n * n))) / (1 + z * z / n)
        AS cautious_rate,
    rank() OVER (ORDER BY cautious_rate DESC) AS place
FROM counts
