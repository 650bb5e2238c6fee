-- Every CSV line with its verdict and the fields that the queries use.
WITH split AS (
    SELECT *, regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1) AS raw,
        regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",][^,]*|),){15}') AS well_shaped
    FROM csv_lines
), unquoted AS (
    SELECT *, [nullif(if(x LIKE '"%', replace(x[2:-2], '""', '"'), x), '') FOR x IN raw] AS f,
        trim(translate(f[7], '$,', ''), E' \t') AS dollars
    FROM split
)
SELECT file_name,
    CASE WHEN line_text IN ('', 'User,Card,Year,Month,Day,Time,Amount,Use Chip,Merchant Name,'
            || 'Merchant City,Merchant State,Zip,MCC,Errors?,Is Fraud?') THEN 'skipped'
        WHEN NOT well_shaped THEN 'bad_shape'
        WHEN f[3] SIMILAR TO '[0-9]{1,9}' AND f[4] SIMILAR TO '[0-9]{1,9}'
            AND f[5] SIMILAR TO '[0-9]{1,9}' THEN 'accepted'
        ELSE 'bad_number' END AS verdict,
    f[1] AS "user", f[2] AS card, f[6] AS "time", f[9] AS merchant_name,
    f[14] AS errors, f[15] AS is_fraud,
    CASE WHEN verdict = 'accepted' AND try_cast(f[3] AS INT) BETWEEN 1000 AND 9999
        THEN try(make_date(f[3]::INT, f[4]::INT, f[5]::INT)) END AS transaction_date,
    CASE WHEN isfinite(try_cast(dollars AS DOUBLE)) THEN try_cast(dollars AS DOUBLE) END AS amount
FROM unquoted
