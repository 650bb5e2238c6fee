SELECT report_key AS merchant_state, transaction_count, sum_amount, fraud_rate, count_big_amount
FROM standard_reports
WHERE report = 'state'
