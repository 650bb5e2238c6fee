WITH quotes AS (
    SELECT * FROM reply_rates WHERE rate IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY looked_up_at ORDER BY lookup_id DESC) = 1
), payments AS (
    SELECT * FROM history WHERE clean AND moment IS NOT NULL
)
SELECT user_id, card, moment AS occurred_at, amount, lookup_id, coalesce(q.rate, 26000) AS rate,
    amount * coalesce(q.rate, 26000) AS amount_vnd
FROM payments ASOF LEFT JOIN quotes q ON moment >= looked_up_at
