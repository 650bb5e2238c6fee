WITH probes AS (
    SELECT user_id, card, moment AS probe_at, max(amount) AS probe_usd
    FROM history
    WHERE amount > 0 AND amount <= 2 AND errors IS NULL AND moment IS NOT NULL
    GROUP BY user_id, card, moment
), large AS (
    SELECT * FROM history WHERE vnd > 5000000 AND moment IS NOT NULL
)
SELECT l.user_id, l.card, probe_at, probe_usd, moment AS paid_at, amount, merchant_name, is_fraud
FROM large l ASOF JOIN probes p ON l.user_id = p.user_id AND l.card = p.card AND moment > probe_at
WHERE date_diff('second', probe_at, moment) <= 86400
