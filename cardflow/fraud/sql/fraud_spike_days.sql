WITH frauds AS (
    SELECT merchant_state, transaction_date FROM history WHERE fraud AND transaction_date IS NOT NULL
), daily AS (
    SELECT *, count(*) AS fraud_count FROM frauds GROUP BY ALL
)
SELECT d.*, count(f.transaction_date) AS prior_count
FROM daily d
LEFT JOIN frauds f ON f.merchant_state IS NOT DISTINCT FROM d.merchant_state
    AND d.transaction_date - f.transaction_date BETWEEN 1 AND 28
GROUP BY ALL
HAVING fraud_count >= 3 AND 28 * fraud_count > 3 * prior_count
