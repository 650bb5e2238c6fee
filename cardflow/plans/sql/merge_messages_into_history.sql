WITH known AS (
    SELECT *, (user_id, card, txn_year, txn_month, txn_day, txn_time, amount, merchant_name) AS id
    FROM (SELECT * REPLACE (if(isfinite(amount), amount, NULL) AS amount) FROM card_transactions)
), winners AS (
    SELECT "user", card, "year", "month", "day", "time", amount, use_chip, merchant_name,
        merchant_city, merchant_state, zip, mcc, errors, is_fraud,
        ("user", card, "year", "month", "day", "time", amount, merchant_name) AS id
    FROM feed
    WHERE clean OR fraud
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY msg_offset DESC) = 1
)
SELECT k.* EXCLUDE (id) REPLACE (coalesce(w.is_fraud, k.is_fraud) AS is_fraud),
    if(w.is_fraud IS NULL OR w.is_fraud = k.is_fraud, 'kept', 'relabelled') AS action
FROM known k LEFT JOIN winners w ON w.id IS NOT DISTINCT FROM k.id
UNION ALL
SELECT w.* EXCLUDE (id), 'inserted'
FROM winners w ANTI JOIN known k ON w.id IS NOT DISTINCT FROM k.id
