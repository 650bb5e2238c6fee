WITH RECURSIVE weeks AS (
    SELECT merchant_name, date_trunc('week', transaction_date)::DATE AS week_start,
        sum(greatest(try_cast(amount AS DECIMAL(28, 2)), 0)) AS sales,
        sum(greatest(-try_cast(amount AS DECIMAL(28, 2)), 0)) AS refunds,
        count(amount) - count(try_cast(amount AS DECIMAL(28, 2))) AS oversized_count,
        row_number() OVER (PARTITION BY merchant_name ORDER BY week_start) AS n
    FROM history
    WHERE successful AND merchant_name IS NOT NULL AND transaction_date IS NOT NULL
    GROUP BY merchant_name, week_start
), settled AS (
    SELECT *, sales - refunds AS due FROM weeks WHERE n = 1
    UNION ALL
    SELECT w.*, w.sales - w.refunds + least(s.due, 0)
    FROM settled s JOIN weeks w ON w.merchant_name = s.merchant_name AND w.n = s.n + 1
)
SELECT merchant_name, week_start, sales::DOUBLE AS sales_usd, refunds::DOUBLE AS refunds_usd,
    greatest(due, 0)::DOUBLE AS payout_usd, greatest(-due, 0)::DOUBLE AS owed_usd, oversized_count
FROM settled
