SELECT msg_offset, arrived_at,
    CASE WHEN NOT readable THEN 'unreadable'
        WHEN NOT (clean OR fraud) THEN 'bad_label'
        WHEN transaction_date IS NULL THEN 'bad_date' END AS reason,
    octet_length(payload)::INT AS payload_bytes
FROM feed
WHERE reason IS NOT NULL
