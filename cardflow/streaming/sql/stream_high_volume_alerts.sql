SELECT DISTINCT "user", transaction_date,
    count(*) OVER (PARTITION BY "user" ORDER BY transaction_date RANGE INTERVAL 6 DAYS PRECEDING)
        AS transactions_in_7d
FROM feed
WHERE clean AND "user" IS NOT NULL AND transaction_date IS NOT NULL AND amount IS NOT NULL
QUALIFY transactions_in_7d >= 5
