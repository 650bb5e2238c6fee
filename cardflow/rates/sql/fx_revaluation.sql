WITH quotes AS (
    SELECT looked_up_at, arg_max(rate, lookup_id) AS rate
    FROM reply_rates
    WHERE rate IS NOT NULL
    GROUP BY looked_up_at
), priced AS (
    SELECT transaction_date, coalesce(amount, 0) AS usd, coalesce(q.rate, 26000) AS rate
    FROM history h ASOF LEFT JOIN quotes q ON h.moment >= q.looked_up_at
    WHERE successful AND moment IS NOT NULL
)
SELECT date_trunc('month', transaction_date)::DATE AS month_start,
    count(*) AS transaction_count, sum(usd) AS sum_usd, sum(usd * 26000) AS fixed_vnd,
    sum(usd * rate) AS dated_vnd, sum(usd * (26000 - rate)) AS overstated_vnd
FROM priced
GROUP BY month_start
