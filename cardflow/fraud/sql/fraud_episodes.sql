WITH gaps AS (
    SELECT *, date_diff('second', lag(moment) OVER (PARTITION BY user_id, card ORDER BY moment), moment)
        AS gap
    FROM history
    WHERE fraud AND has_card AND moment IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (gap > 72 * 3600) OVER (PARTITION BY user_id, card ORDER BY moment)
        AS episode
    FROM gaps
)
SELECT user_id, card, min(moment) AS started_at, max(moment) AS ended_at, count(*) AS fraud_count,
    count(DISTINCT merchant_name) AS merchant_count,
    coalesce(sum(amount) FILTER (amount > 0 AND errors IS NULL), 0) AS loss_usd
FROM numbered
GROUP BY user_id, card, episode
