SELECT "user", card, "year", "month", "day", "time", amount, merchant_name,
    count(*) AS message_count,
    arg_max(is_fraud, msg_offset) AS final_label,
    abs(date_diff('second', min(arrived_at) FILTER (clean), min(arrived_at) FILTER (fraud)))
        AS delay_seconds
FROM feed
WHERE clean OR fraud
GROUP BY "user", card, "year", "month", "day", "time", amount, merchant_name
HAVING count(DISTINCT is_fraud) = 2
