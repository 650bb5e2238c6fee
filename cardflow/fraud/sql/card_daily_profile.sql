WITH used AS (
    SELECT * FROM history WHERE (clean OR fraud) AND has_card AND transaction_date IS NOT NULL
), earlier AS (
    SELECT d.*, e.errors, e.merchant_name, e.amount, d.transaction_date - e.transaction_date AS ago
    FROM (SELECT DISTINCT user_id, card, transaction_date FROM used) d
    LEFT JOIN used e
        ON e.user_id = d.user_id AND e.card = d.card AND e.transaction_date < d.transaction_date
)
SELECT user_id, card, transaction_date,
    count(*) FILTER (ago <= 7) AS count_7d,
    count(*) FILTER (ago <= 30) AS count_30d,
    count(errors) FILTER (ago <= 30) AS error_count_30d,
    count(DISTINCT merchant_name) FILTER (ago <= 30) AS merchant_count_30d,
    avg(amount) FILTER (ago <= 30 AND amount > 0) AS mean_usd_30d,
    min(ago)::INT AS idle_days
FROM earlier
GROUP BY user_id, card, transaction_date
