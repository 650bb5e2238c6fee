WITH keyed AS (
    SELECT *, unnest(['merchant', 'city', 'state']) AS report,
        unnest([merchant_name, merchant_city, merchant_state]) AS report_key
    FROM reported
    WHERE fraud
)
SELECT report, report_key, count(*) AS fraud_count, count(DISTINCT user_id) AS user_count,
    coalesce(sum(amount), 0) AS fraud_usd
FROM keyed ANTI JOIN standard_reports USING (report, report_key)
WHERE report_key IS NOT NULL
GROUP BY report, report_key
