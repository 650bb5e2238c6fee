WITH as_text AS (
    SELECT COLUMNS(*)::VARCHAR
    FROM (SELECT * REPLACE (if(isfinite(amount), amount + 0, NULL) AS amount) FROM card_transactions)
), frequencies AS (
    SELECT column_name, content, count(*) AS n
    FROM as_text UNPIVOT INCLUDE NULLS (content FOR column_name IN (COLUMNS(*)))
    GROUP BY ALL
)
SELECT column_name,
    coalesce(sum(n) FILTER (content IS NULL), 0)::BIGINT AS null_count,
    coalesce(sum(n) FILTER (trim(content, ' ') = ''), 0)::BIGINT AS blank_count,
    count(content) AS distinct_count,
    coalesce(max(n) FILTER (content IS NOT NULL), 0) AS top_count
FROM (DESCRIBE card_transactions) LEFT JOIN frequencies USING (column_name)
GROUP BY column_name
