WITH takings AS (
    SELECT merchant_name, round(sum(vnd)) AS sum_amount
    FROM history
    WHERE successful AND merchant_name IS NOT NULL
    GROUP BY merchant_name
    HAVING sum_amount > 0
)
SELECT *, rank() OVER (ORDER BY sum_amount DESC) AS place,
    sum_amount / sum(sum_amount) OVER () AS share,
    sum(sum_amount) OVER (ORDER BY sum_amount DESC) / sum(sum_amount) OVER () AS cumulative_share
FROM takings
