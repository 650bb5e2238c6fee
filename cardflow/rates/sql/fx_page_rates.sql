SELECT lookup_id, currency, currency_name, rate
FROM board_rows
WHERE currency IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY lookup_id, currency ORDER BY place) = 1
