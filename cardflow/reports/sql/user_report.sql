SELECT user_id AS "user", current_transactions_7d, is_high_volume_7d, error_beyond_avg,
    fraud_beyond_avg
FROM user_flags
