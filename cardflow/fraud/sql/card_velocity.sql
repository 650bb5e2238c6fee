WITH spans AS (
    SELECT user_id, card, moment,
        count(*) OVER (timeline RANGE INTERVAL 3599 SECONDS PRECEDING) AS n,
        sum(greatest(amount, 0)) OVER (timeline RANGE INTERVAL 86399 SECONDS PRECEDING) AS usd
    FROM history
    WHERE (clean OR fraud) AND has_card AND moment IS NOT NULL
    WINDOW timeline AS (PARTITION BY user_id, card ORDER BY moment)
)
SELECT user_id, card, max(n) AS peak_count_1h, first(moment ORDER BY n DESC, moment) AS peak_at,
    max(usd) AS peak_usd_24h
FROM spans
GROUP BY user_id, card
