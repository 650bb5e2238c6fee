-- Every message with its decoded fields, date, moment and lag in seconds.
WITH texts AS MATERIALIZED (
    SELECT *, decode(payload, 'replace') AS content FROM topic_messages
), objects AS MATERIALIZED (
    SELECT *, CASE WHEN encode(content) = payload AND json_valid(content)
        AND regexp_matches(content, '^\s*\{') THEN content END AS j
    FROM texts
), fields AS (
    SELECT msg_offset, payload, make_timestamp(epoch_us(arrived_at)) AS arrived_at,
        j IS NOT NULL AS readable,
        j ->> 'user' AS "user",
        j ->> 'card' AS card,
        CASE WHEN json_type(j, '$.year') LIKE '%INT' THEN try((j ->> 'year')::INT) END AS "year",
        CASE WHEN json_type(j, '$.month') LIKE '%INT' THEN try((j ->> 'month')::INT) END AS "month",
        CASE WHEN json_type(j, '$.day') LIKE '%INT' THEN try((j ->> 'day')::INT) END AS "day",
        j ->> 'time' AS "time",
        CASE WHEN json_type(j, '$.amount') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            AND isfinite(try((j ->> 'amount')::DOUBLE)) THEN (j ->> 'amount')::DOUBLE END AS amount,
        j ->> 'use_chip' AS use_chip,
        j ->> 'merchant_name' AS merchant_name,
        j ->> 'merchant_city' AS merchant_city,
        j ->> 'merchant_state' AS merchant_state,
        j ->> 'zip' AS zip,
        j ->> 'mcc' AS mcc,
        j ->> 'errors' AS errors,
        j ->> 'is_fraud' AS is_fraud
    FROM objects
)
SELECT *,
    CASE WHEN "year" BETWEEN 1000 AND 9999
        THEN try(make_date("year", "month", "day")) END AS transaction_date,
    CASE WHEN regexp_full_match("time", '([01]?[0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])?')
        THEN try_cast("time" AS TIME) END AS clock,
    transaction_date + clock AS moment,
    (epoch_us(arrived_at) - epoch_us(moment)) / 1e6 AS lag_seconds,
    amount * 26000 AS vnd,
    coalesce(is_fraud = 'No', false) AS clean,
    coalesce(is_fraud = 'Yes', false) AS fraud,
    clean AND errors IS NULL AS successful
FROM fields
