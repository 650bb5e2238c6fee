WITH dated AS (
    SELECT *, min(transaction_date) FILTER (fraud) OVER (PARTITION BY user_id, card) AS first_fraud
    FROM history
    WHERE has_card AND transaction_date IS NOT NULL
)
SELECT merchant_name, count(DISTINCT (user_id, card)) AS card_count,
    count(DISTINCT (user_id, card)) FILTER (first_fraud - transaction_date BETWEEN 1 AND 30)
        AS victim_count,
    victim_count / card_count AS victim_share
FROM dated
WHERE successful AND merchant_name IS NOT NULL
GROUP BY merchant_name
HAVING victim_count >= 2
