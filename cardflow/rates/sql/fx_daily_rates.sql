WITH lookups AS (
    SELECT *, looked_up_at::DATE AS rate_date FROM reply_rates
), calendar AS (
    SELECT unnest(generate_series(min(rate_date), max(rate_date), INTERVAL 1 DAY))::DATE AS rate_date
    FROM lookups
), daily AS (
    SELECT rate_date, count(lookup_id) AS lookup_count, lookup_count - count(rate) AS failed_count
    FROM calendar LEFT JOIN lookups USING (rate_date)
    GROUP BY rate_date
), closing AS (
    SELECT * FROM lookups WHERE rate IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY rate_date ORDER BY looked_up_at DESC, lookup_id DESC) = 1
)
SELECT d.*, coalesce(c.rate, 26000) AS rate, (d.rate_date - c.rate_date)::INT AS age_days
FROM daily d ASOF LEFT JOIN closing c ON d.rate_date >= c.rate_date
