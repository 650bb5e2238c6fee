WITH RECURSIVE texts AS MATERIALIZED (
    SELECT row_number() OVER () AS line, doc_id,
        regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS MATERIALIZED (
    SELECT DISTINCT line, unnest([
        array_to_string(words[i:i + 3], ' ') FOR i IN range(1, greatest(len(words) - 2, 2))
    ]) AS shingle
    FROM texts
    WHERE len(words) > 0
), sizes AS (
    SELECT line, count(shingle) AS size FROM texts LEFT JOIN shingles USING (line) GROUP BY line
), links AS MATERIALIZED (
    SELECT a, b
    FROM (
        SELECT x.line AS a, y.line AS b, count(*) AS shared
        FROM shingles x JOIN shingles y ON x.shingle = y.shingle AND x.line <> y.line
        GROUP BY a, b
    ) JOIN sizes x ON x.line = a JOIN sizes y ON y.line = b
    WHERE 100 * shared >= 85 * (x.size + y.size - shared)
), reached AS (
    SELECT line, doc_id AS other_id FROM texts
    UNION
    SELECT b, other_id FROM reached JOIN links ON line = a
)
SELECT doc_id, size AS n_shingles, min(other_id) AS component_id
FROM texts JOIN sizes USING (line) JOIN reached USING (line)
GROUP BY line, doc_id, size
