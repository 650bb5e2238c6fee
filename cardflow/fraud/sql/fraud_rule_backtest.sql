WITH signs AS (
    SELECT fraud, coalesce(vnd > 5000000, false) AS big, errors IS NOT NULL AS failed,
        count(amount) OVER (PARTITION BY user_id ORDER BY transaction_date
            RANGE INTERVAL 6 DAYS PRECEDING) >= 5 AS busy
    FROM history
    WHERE (clean OR fraud) AND user_id IS NOT NULL AND transaction_date IS NOT NULL
), rules AS (
    SELECT unnest(['big_amount', 'high_volume', 'has_error', 'any']) AS rule, unnest(range(4)) AS i
), flags AS (
    SELECT fraud, unnest([big, busy, failed, big OR busy OR failed]) AS flagged, unnest(range(4)) AS i
    FROM signs
)
SELECT rule,
    count(*) FILTER (flagged AND fraud) AS true_positives,
    count(*) FILTER (flagged AND NOT fraud) AS false_positives,
    count(*) FILTER (NOT flagged AND fraud) AS false_negatives,
    count(*) FILTER (NOT flagged AND NOT fraud) AS true_negatives,
    true_positives / nullif(true_positives + false_positives, 0) AS hit_rate,
    true_positives / nullif(true_positives + false_negatives, 0) AS recall
FROM rules LEFT JOIN flags USING (i)
GROUP BY rule
