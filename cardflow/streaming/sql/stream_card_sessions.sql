WITH gaps AS (
    SELECT *, date_diff('second', lag(moment) OVER (PARTITION BY "user", card ORDER BY moment), moment)
        AS gap
    FROM feed
    WHERE (clean OR fraud) AND "user" IS NOT NULL AND card IS NOT NULL AND lag_seconds <= 86400
), numbered AS (
    SELECT *, count(*) FILTER (gap > 1800) OVER (PARTITION BY "user", card ORDER BY moment) AS burst
    FROM gaps
)
SELECT "user", card, min(moment) AS started_at, max(moment) AS ended_at, count(*) AS message_count,
    count(errors) AS error_count, count(*) FILTER (fraud) AS fraud_count,
    coalesce(sum(amount), 0) AS sum_usd
FROM numbered
GROUP BY "user", card, burst
