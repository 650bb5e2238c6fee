SELECT if(clean, 'data', 'fraud') AS folder, "user", card, "year", "month", "day",
    if(clean AND length("time") = 5, "time" || ':00', "time") AS "time",
    amount, use_chip, merchant_name, merchant_city, merchant_state, zip, mcc, errors, is_fraud,
    transaction_date,
    CASE WHEN clean THEN amount * coalesce(
        (SELECT rate FROM resolved_rates ORDER BY looked_up_at DESC, lookup_id DESC LIMIT 1), 26000)
    END AS amount_vnd
FROM feed
WHERE clean OR fraud
