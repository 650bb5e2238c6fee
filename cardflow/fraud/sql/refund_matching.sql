WITH used AS (
    SELECT * FROM history
    WHERE successful AND has_card AND merchant_name IS NOT NULL AND moment IS NOT NULL
)
SELECT user_id, card, merchant_name, moment AS refund_at, amount, (
    SELECT max(p.moment)
    FROM used p
    WHERE p.user_id = r.user_id AND p.card = r.card AND p.merchant_name = r.merchant_name
        AND p.amount = -r.amount AND p.moment BETWEEN r.moment - INTERVAL 60 DAYS AND r.moment
) AS purchase_at
FROM used r
WHERE amount < 0
