WITH past AS (
    SELECT user_id, count(*) AS n, max(amount) AS largest, list(DISTINCT merchant_name) AS merchants
    FROM history
    WHERE successful
    GROUP BY user_id
)
SELECT msg_offset, "user", coalesce(n, 0) AS history_count, largest AS history_max,
    amount > largest AS above_max,
    CASE WHEN merchant_name IS NOT NULL
        THEN NOT coalesce(list_contains(merchants, merchant_name), false) END AS new_merchant
FROM feed LEFT JOIN past ON user_id = "user"
WHERE (clean OR fraud) AND "user" IS NOT NULL
