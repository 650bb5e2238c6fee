SELECT user_id, card, transaction_date, txn_time, vnd AS amount_vnd,
    count(amount) OVER (PARTITION BY user_id ORDER BY transaction_date
        RANGE INTERVAL 6 DAYS PRECEDING) AS transactions_in_7d
FROM history
WHERE clean AND user_id IS NOT NULL AND transaction_date IS NOT NULL
