-- Every lookup with the rate in the service's reply, null if the reply is unusable.
SELECT lookup_id, make_timestamp(epoch_us(looked_up_at)) AS looked_up_at,
    CASE WHEN isfinite(quoted) THEN quoted END AS rate
FROM (SELECT *, try((body ->> '$.rates.VND')::DOUBLE) AS quoted FROM rate_replies)
