WITH charges AS (
    SELECT DISTINCT user_id, card, merchant_name, amount, moment
    FROM history
    WHERE successful AND has_card AND merchant_name IS NOT NULL AND moment IS NOT NULL AND amount > 0
), gaps AS (
    SELECT *, date_diff('second',
        lag(moment) OVER (PARTITION BY user_id, card, merchant_name, amount ORDER BY moment),
        moment) AS gap
    FROM charges
), numbered AS (
    SELECT *, count(*) FILTER (gap > 300) OVER (
        PARTITION BY user_id, card, merchant_name, amount ORDER BY moment) AS run
    FROM gaps
)
SELECT user_id, card, merchant_name, amount, min(moment) AS first_at, max(moment) AS last_at,
    count(*) AS charge_count, amount * (count(*) - 1) AS excess_usd
FROM numbered
GROUP BY user_id, card, merchant_name, amount, run
HAVING count(*) >= 2
