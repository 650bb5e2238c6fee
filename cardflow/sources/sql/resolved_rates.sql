-- Every lookup's rate after the fallbacks.
WITH dollar AS (
    SELECT * FROM board_rows WHERE currency = 'USD'
    QUALIFY row_number() OVER (PARTITION BY lookup_id ORDER BY place) = 1
)
SELECT r.lookup_id, r.looked_up_at,
    CASE WHEN r.rate IS NOT NULL THEN 'api'
        WHEN d.rate IS NOT NULL THEN 'page'
        WHEN d.lookup_id IS NULL AND b.lookup_id IS NOT NULL THEN 'page_default'
        ELSE 'default' END AS source,
    coalesce(r.rate, d.rate, if(source = 'page_default', 24000, 26000)) AS rate
FROM reply_rates r
LEFT JOIN dollar d ON d.lookup_id = r.lookup_id
LEFT JOIN (SELECT DISTINCT lookup_id FROM board_rows) b ON b.lookup_id = r.lookup_id
