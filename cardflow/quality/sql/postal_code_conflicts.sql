WITH places AS (
    SELECT zip, merchant_state, merchant_city, count(*) AS row_count FROM history GROUP BY ALL
), usual AS (
    SELECT zip, merchant_state AS usual_state, merchant_city AS usual_city
    FROM places
    WHERE merchant_state IS NOT NULL AND merchant_city IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY zip ORDER BY row_count DESC, merchant_state, merchant_city) = 1
)
SELECT *,
    CASE WHEN merchant_state IS NULL OR merchant_city IS NULL THEN 'missing'
        WHEN lower(trim(merchant_state, ' ')) = lower(trim(usual_state, ' '))
            AND lower(trim(merchant_city, ' ')) = lower(trim(usual_city, ' ')) THEN 'spelling'
        ELSE 'different' END AS conflict
FROM places JOIN usual USING (zip)
WHERE merchant_state IS DISTINCT FROM usual_state OR merchant_city IS DISTINCT FROM usual_city
