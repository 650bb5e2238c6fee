SELECT report_key::INT AS "hour", transaction_count, fraud_rate, count_big_amount
FROM standard_reports
WHERE report = 'hour'
