-- The stored history with finite amounts, dates, moments and the meaning of its labels.
WITH typed AS (
    SELECT * REPLACE (CASE WHEN isfinite(amount) THEN amount END AS amount),
        CASE WHEN txn_year BETWEEN 1000 AND 9999
            THEN try(make_date(txn_year, txn_month, txn_day)) END AS transaction_date,
        CASE WHEN regexp_full_match(txn_time, '([01]?[0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])?')
            THEN try_cast(txn_time AS TIME) END AS clock
    FROM card_transactions
)
SELECT *,
    amount * 26000 AS vnd,
    transaction_date + clock AS moment,
    hour(clock)::INT AS "hour",
    dayname(transaction_date) AS day_of_week,
    coalesce(is_fraud = 'No', false) AS clean,
    coalesce(is_fraud = 'Yes', false) AS fraud,
    clean AND errors IS NULL AS successful,
    user_id IS NOT NULL AND card IS NOT NULL AS has_card
FROM typed
