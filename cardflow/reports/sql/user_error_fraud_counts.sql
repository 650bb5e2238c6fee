SELECT user_id, clean_count, error_count, fraud_count, mean_errors, mean_frauds FROM user_flags
