SELECT report_key AS day_of_week, transaction_count, sum_amount
FROM standard_reports
WHERE report = 'day_of_week'
