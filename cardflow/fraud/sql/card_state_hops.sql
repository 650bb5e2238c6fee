WITH visits AS (
    SELECT DISTINCT user_id, card, moment, upper(trim(merchant_state, ' ')) AS state
    FROM history
    WHERE (clean OR fraud) AND use_chip IN ('Chip', 'Swipe') AND has_card
        AND moment IS NOT NULL AND merchant_state IS NOT NULL
)
SELECT user_id, card, lag(moment) OVER timeline AS from_at, lag(state) OVER timeline AS from_state,
    moment AS to_at, state AS to_state, date_diff('second', from_at, to_at) AS gap_seconds
FROM visits
WINDOW timeline AS (PARTITION BY user_id, card ORDER BY moment, state)
QUALIFY from_state <> to_state AND gap_seconds <= 7200
