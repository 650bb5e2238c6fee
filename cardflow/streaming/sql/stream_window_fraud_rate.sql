WITH spans AS (
    SELECT use_chip, fraud,
        time_bucket(INTERVAL 15 MINUTES, moment) - to_minutes(unnest([0, 15, 30, 45])) AS window_start
    FROM feed
    WHERE (successful OR fraud) AND lag_seconds <= 86400
)
SELECT window_start, use_chip, count(*) FILTER (NOT fraud) AS transaction_count,
    count(*) FILTER (fraud) AS fraud_count, 100 * fraud_count / count(*) AS fraud_rate
FROM spans
GROUP BY window_start, use_chip
