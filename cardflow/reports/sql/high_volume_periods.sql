WITH high_days AS (
    SELECT user_id, d, count(*) AS n
    FROM (
        SELECT user_id, transaction_date + unnest(range(7))::INT AS d
        FROM history
        WHERE clean AND user_id IS NOT NULL AND transaction_date IS NOT NULL AND amount IS NOT NULL
    )
    GROUP BY user_id, d
    HAVING n >= 5
), runs AS (
    SELECT *, d - (row_number() OVER (PARTITION BY user_id ORDER BY d))::INT AS run FROM high_days
)
SELECT user_id, min(d) AS start_date, max(d) AS end_date, max(n) AS peak_count
FROM runs
GROUP BY user_id, run
