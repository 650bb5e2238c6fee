WITH failed AS (
    SELECT *, list_distinct([trim(p) FOR p IN string_split(errors, ',') IF trim(p) <> '']) AS reasons
    FROM history
    WHERE (clean OR fraud) AND errors IS NOT NULL
)
SELECT reason, use_chip, count(*) AS row_count, count(*) FILTER (fraud) AS fraud_count,
    count(DISTINCT user_id) AS user_count, coalesce(sum(amount), 0) AS sum_usd
FROM (SELECT *, unnest(if(len(reasons) = 0, ['(unspecified)'], reasons)) AS reason FROM failed)
GROUP BY reason, use_chip
