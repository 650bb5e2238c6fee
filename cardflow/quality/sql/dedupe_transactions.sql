SELECT * REPLACE (CASE WHEN isfinite(amount) THEN amount END AS amount), count(*) AS copies
FROM card_transactions
GROUP BY ALL
