SELECT greatest(arrived_at::DATE - transaction_date, 0)::INT AS days_late,
    count(*) AS message_count,
    sum(count(*)) OVER (ORDER BY days_late) / sum(count(*)) OVER () AS arrived_share
FROM feed
WHERE (clean OR fraud) AND transaction_date IS NOT NULL
GROUP BY days_late
