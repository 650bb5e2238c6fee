WITH attempts AS (
    SELECT * FROM feed
    WHERE clean AND lag_seconds <= 86400
        AND "user" IS NOT NULL AND card IS NOT NULL AND merchant_name IS NOT NULL AND amount IS NOT NULL
)
SELECT f.msg_offset, f."user", f.amount, r.msg_offset AS retry_offset,
    date_diff('second', f.moment, r.moment) AS wait_seconds
FROM attempts f
LEFT JOIN attempts r ON r.successful AND r."user" = f."user" AND r.card = f.card
    AND r.merchant_name = f.merchant_name AND r.amount = f.amount
    AND r.moment BETWEEN f.moment AND f.moment + INTERVAL 600 SECONDS
WHERE NOT f.successful
QUALIFY row_number() OVER (PARTITION BY f.msg_offset ORDER BY r.moment, r.msg_offset) = 1
