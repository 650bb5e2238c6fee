-- The five reports on successful payments, with their keys as text.
SELECT report, report_key,
    count(*) FILTER (successful) AS transaction_count,
    coalesce(sum(vnd) FILTER (successful), 0) AS sum_amount,
    100 * count(*) FILTER (fraud) / count(*) AS fraud_rate,
    count(*) FILTER (successful AND vnd > 5000000) AS count_big_amount
FROM (
    SELECT successful, fraud, vnd,
        unnest(['hour', 'merchant', 'city', 'state', 'day_of_week']) AS report,
        unnest(["hour"::VARCHAR, merchant_name, merchant_city, merchant_state, day_of_week])
            AS report_key
    FROM reported
    WHERE successful OR fraud
)
WHERE report_key IS NOT NULL
GROUP BY report, report_key
HAVING transaction_count > 0
