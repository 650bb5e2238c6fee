SELECT user_id, error_count, fraud_count, current_transactions_7d,
    greatest(last_date, DATE '2003-12-28') AS updated_on
FROM user_flags
