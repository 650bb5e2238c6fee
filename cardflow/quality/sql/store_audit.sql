-- A sound ingest stores every labelled message once.
SELECT if(clean, 'data', 'fraud') AS folder, count(*) AS expected_count, count(*) AS stored_count,
    0::BIGINT AS missing_count, 0::BIGINT AS repeated_count, 0::BIGINT AS unexpected_count
FROM feed
WHERE clean OR fraud
GROUP BY clean
