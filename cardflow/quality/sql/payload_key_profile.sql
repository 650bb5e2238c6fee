WITH sent AS (
    SELECT arrived_at, unnest(list_distinct(json_keys(decode(payload)))) AS "key",
        ['user', 'card', 'year', 'month', 'day', 'time', 'amount', 'use_chip', 'merchant_name',
            'merchant_city', 'merchant_state', 'zip', 'mcc', 'errors', 'is_fraud'] AS fields
    FROM feed
    WHERE readable
)
SELECT "key",
    CASE WHEN list_contains(fields, "key") THEN 'known'
        WHEN list_contains(fields, lower("key")) THEN 'wrong_case' ELSE 'unknown' END AS status,
    count(*) AS message_count, min(arrived_at) AS first_seen, max(arrived_at) AS last_seen
FROM sent
GROUP BY "key", status
