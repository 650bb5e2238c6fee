SELECT transaction_date, count(*) FILTER (arrived_at < TIMESTAMP '2004-03-01') AS count_before,
    count(*) AS transaction_count, coalesce(sum(vnd), 0) AS sum_amount,
    CASE count_before WHEN 0 THEN 'new' WHEN transaction_count THEN 'unchanged' ELSE 'restated' END
        AS status
FROM feed
WHERE successful AND transaction_date IS NOT NULL
GROUP BY transaction_date
