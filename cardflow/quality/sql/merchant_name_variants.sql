WITH spellings AS (
    SELECT merchant_name, count(*) AS row_count,
        trim(regexp_replace(lower(nfc_normalize(merchant_name)), '[\s\pZ]+', ' ', 'g')) AS folded
    FROM card_transactions
    WHERE merchant_name IS NOT NULL
    GROUP BY merchant_name
)
SELECT merchant_name,
    first(merchant_name) OVER (PARTITION BY folded ORDER BY row_count DESC, merchant_name)
        AS canonical_name,
    row_count, count(*) OVER (PARTITION BY folded) AS variant_count
FROM spellings
