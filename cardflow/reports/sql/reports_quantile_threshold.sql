WITH payments AS (
    SELECT *, quantile_cont(vnd, 0.95) OVER () AS threshold FROM reported WHERE successful
), keyed AS (
    SELECT vnd, threshold, unnest(['hour', 'merchant', 'city', 'state']) AS report,
        unnest(["hour"::VARCHAR, merchant_name, merchant_city, merchant_state]) AS report_key
    FROM payments
)
SELECT report, report_key, count(*) AS transaction_count,
    count(*) FILTER (vnd > threshold) AS count_big_amount, threshold
FROM keyed
WHERE report_key IS NOT NULL
GROUP BY report, report_key, threshold
