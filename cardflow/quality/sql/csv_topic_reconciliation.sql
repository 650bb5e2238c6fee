WITH filed AS (
    SELECT transaction_date, "user", card, "time", amount, merchant_name FROM csv_rows
), sent AS (
    SELECT transaction_date, "user", card, "time", amount, merchant_name FROM feed
), sides AS (
    SELECT transaction_date, 'file' AS side FROM filed
    UNION ALL SELECT transaction_date, 'topic' FROM sent
    UNION ALL SELECT transaction_date, 'both' FROM (FROM filed INTERSECT ALL FROM sent)
)
SELECT transaction_date,
    count(*) FILTER (side = 'file') AS file_count,
    count(*) FILTER (side = 'topic') AS topic_count,
    count(*) FILTER (side = 'both') AS matched_count,
    file_count - matched_count AS missing_count,
    topic_count - matched_count AS surplus_count
FROM sides
WHERE transaction_date IS NOT NULL
GROUP BY transaction_date
