SELECT hour(clock)::INT AS "hour", count(*) FILTER (successful) AS transaction_count,
    100 * count(*) FILTER (fraud) / count(*) AS fraud_rate,
    count(*) FILTER (successful AND vnd > 5000000) AS count_big_amount
FROM feed
WHERE (successful OR fraud) AND clock IS NOT NULL
GROUP BY 1
HAVING transaction_count > 0
