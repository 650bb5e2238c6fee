WITH payloads AS (
    SELECT page_id, strlen(payload) AS payload_bytes, unhex(sha1(payload))::BIT::VARCHAR AS bits,
        max(page_id) OVER (PARTITION BY payload) AS last_id
    FROM (SELECT page_id, coalesce(html, '') AS payload FROM pages)
)
SELECT page_id, payload_bytes,
    array_to_string([
        substr('ABCDEFGHIJKLMNOPQRSTUVWXYZ234567', ('0b' || substr(bits, i, 5))::INT + 1, 1)
        FOR i IN range(1, 160, 5)
    ], '') AS payload_digest,
    if(page_id IS DISTINCT FROM last_id, 'revisit', 'response') AS record_type,
    CASE WHEN page_id IS DISTINCT FROM last_id THEN last_id END AS refers_to
FROM payloads
