WITH weekly AS (
    SELECT *, count(amount) FILTER (clean) OVER (
        PARTITION BY user_id ORDER BY transaction_date RANGE INTERVAL 6 DAYS PRECEDING) AS in_week
    FROM reported
    WHERE (clean OR fraud) AND user_id IS NOT NULL AND transaction_date <= DATE '2003-11-30'
), figures AS (
    SELECT user_id, max(in_week) AS busiest, count(errors) FILTER (clean) AS failures,
        count(*) FILTER (fraud) AS frauds
    FROM weekly
    GROUP BY user_id
), earlier AS (
    SELECT user_id,
        [busiest >= 5, failures > avg(failures) OVER (), frauds > avg(frauds) OVER ()] AS flags
    FROM figures
), compared AS (
    SELECT user_id,
        unnest(['is_high_volume_7d', 'error_beyond_avg', 'fraud_beyond_avg']) AS flag,
        unnest([is_high_volume_7d, error_beyond_avg, fraud_beyond_avg]) AS is_set,
        unnest(coalesce(flags, [false, false, false])) AS was_set
    FROM user_flags LEFT JOIN earlier USING (user_id)
)
SELECT user_id AS "user", flag, if(is_set, 'raised', 'cleared') AS change
FROM compared
WHERE is_set <> was_set
