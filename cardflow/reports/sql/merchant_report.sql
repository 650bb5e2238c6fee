SELECT report_key AS merchant_name, transaction_count, sum_amount, fraud_rate, count_big_amount
FROM standard_reports
WHERE report = 'merchant'
