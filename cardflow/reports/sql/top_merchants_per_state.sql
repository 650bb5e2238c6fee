WITH takings AS (
    SELECT merchant_state, merchant_name, count(*) AS transaction_count,
        round(coalesce(sum(vnd), 0)) AS sum_amount
    FROM history
    WHERE successful AND merchant_state IS NOT NULL AND merchant_name IS NOT NULL
    GROUP BY ALL
)
SELECT merchant_state,
    (row_number() OVER (PARTITION BY merchant_state ORDER BY sum_amount DESC, merchant_name))::INT
        AS place,
    merchant_name, transaction_count, sum_amount
FROM takings
QUALIFY place <= 10
