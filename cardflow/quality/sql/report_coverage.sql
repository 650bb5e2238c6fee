WITH keyed AS (
    SELECT *, unnest(['user', 'hour', 'merchant', 'city', 'state', 'day_of_week']) AS report,
        unnest([user_id, "hour"::VARCHAR, merchant_name, merchant_city, merchant_state, day_of_week])
            AS report_key
    FROM history
)
SELECT report,
    CASE WHEN NOT (clean OR fraud) THEN 'bad_label'
        WHEN transaction_date IS NULL THEN 'bad_date'
        WHEN transaction_date NOT BETWEEN '2002-09-01' AND '2003-12-31' THEN 'out_of_range'
        WHEN report_key IS NULL THEN 'no_key'
        WHEN fraud THEN 'fraud'
        WHEN errors IS NOT NULL THEN 'error'
        ELSE 'successful' END AS outcome,
    count(*) AS row_count, coalesce(sum(amount), 0) AS sum_usd
FROM keyed
GROUP BY report, outcome
