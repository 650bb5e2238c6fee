WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS line, doc_id, item_id, is_item,
        regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (
        SELECT doc_id, NULL AS item_id, false AS is_item, text FROM documents
        UNION ALL
        SELECT NULL, item_id::VARCHAR, true, text FROM benchmark
    )
), sizes AS (
    SELECT DISTINCT least(len(words), 13) AS size FROM texts WHERE is_item AND len(words) > 0
), windows AS (
    SELECT line, item_id, is_item, size, unnest(range(1, len(words) - size + 2)) AS start,
        unnest([words[i:i + size - 1] FOR i IN range(1, len(words) - size + 2)]) AS content
    FROM texts JOIN sizes ON NOT is_item OR size = least(len(words), 13)
), hits AS (
    SELECT own.line, item.item_id, unnest(range(own.start, own.start + own.size)) AS place
    FROM windows own JOIN windows item USING (content)
    WHERE item.is_item AND NOT own.is_item
), totals AS (
    SELECT line, count(DISTINCT place) AS hit, count(DISTINCT item_id) AS items,
        string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS listed
    FROM hits
    GROUP BY line
)
SELECT doc_id, len(words) AS n_words, coalesce(hit, 0) AS n_hit, coalesce(items, 0) AS n_items,
    sha256(coalesce(listed, '')) AS items_sha256, n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM texts LEFT JOIN totals USING (line)
WHERE NOT is_item
