SELECT msg_offset, readable, "user", card, "year", "month", "day", "time", amount, use_chip,
    merchant_name, merchant_city, merchant_state, zip, mcc, errors, is_fraud
FROM feed
