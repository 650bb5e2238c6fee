WITH quotes AS (
    SELECT looked_up_at, arg_max(rate, lookup_id) AS rate
    FROM reply_rates
    WHERE rate IS NOT NULL
    GROUP BY looked_up_at
), compared AS (
    SELECT source, 100 * (r.rate / nullif(q.rate, 0) - 1) AS deviation
    FROM resolved_rates r ASOF LEFT JOIN quotes q
        ON date_trunc('second', r.looked_up_at) >= q.looked_up_at
    WHERE source <> 'api'
)
SELECT source, count(*) AS lookup_count, count(deviation) AS compared_count,
    avg(deviation) AS mean_error, max(abs(deviation)) AS worst_error
FROM compared
GROUP BY source
