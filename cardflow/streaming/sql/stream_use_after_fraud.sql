SELECT p.msg_offset, p."user", p.card, p.amount, f.msg_offset AS fraud_offset
FROM feed p JOIN feed f ON f."user" = p."user" AND f.card = p.card
WHERE p.successful AND f.fraud
    AND f.arrived_at < p.arrived_at AND p.arrived_at <= f.arrived_at + INTERVAL 168 HOURS
QUALIFY row_number() OVER (PARTITION BY p.msg_offset ORDER BY f.arrived_at DESC, f.msg_offset DESC) = 1
