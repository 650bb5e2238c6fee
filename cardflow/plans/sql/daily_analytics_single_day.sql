WITH runs AS (
    SELECT process_date,
        EXISTS (SELECT 1 FROM history WHERE clean AND transaction_date = process_date) AS published
    FROM unnest([DATE '2003-12-19', DATE '2003-12-20', DATE '2005-01-01']) dates(process_date)
), shown AS (
    SELECT *, max(process_date) FILTER (published) OVER (ORDER BY process_date) AS transaction_date
    FROM runs
), keyed AS (
    SELECT *, unnest(['user', 'hour', 'merchant', 'city', 'state', 'day_of_week']) AS report,
        unnest([user_id, "hour"::VARCHAR, merchant_name, merchant_city, merchant_state, day_of_week])
            AS report_key
    FROM shown JOIN history USING (transaction_date)
    WHERE clean OR fraud
)
SELECT process_date, report, published,
    count(DISTINCT report_key) FILTER (successful OR report = 'user') AS row_count,
    CASE WHEN report <> 'user' THEN count(report_key) FILTER (successful) END AS transaction_total
FROM keyed
GROUP BY process_date, report, published
