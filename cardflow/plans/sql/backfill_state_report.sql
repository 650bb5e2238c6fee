WITH dates AS (
    SELECT unnest(generate_series(DATE '2002-09-01', DATE '2003-12-31', INTERVAL 1 DAY))::DATE
        AS process_date
)
SELECT process_date, merchant_state,
    count(*) FILTER (successful) AS transaction_count,
    coalesce(sum(vnd) FILTER (successful), 0) AS sum_amount,
    100 * count(*) FILTER (fraud) / count(*) AS fraud_rate,
    count(*) FILTER (successful AND vnd > 5000000) AS count_big_amount
FROM dates JOIN reported ON transaction_date <= process_date
WHERE (successful OR fraud) AND merchant_state IS NOT NULL
GROUP BY process_date, merchant_state
HAVING transaction_count > 0
