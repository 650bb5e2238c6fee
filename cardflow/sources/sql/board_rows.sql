-- The rows of each distinct page's rate board, in page order.
WITH boards AS (
    SELECT lookup_id, array_to_string(regexp_extract_all(html,
        '(?s)<table[^>]* class="(?:[^"]* )?table-responsive[ "].*?</table>'), '') AS markup
    FROM (SELECT DISTINCT * FROM rate_pages)
), bodies AS (
    SELECT lookup_id, regexp_extract_all(
        array_to_string(regexp_extract_all(markup, '(?s)<tbody.*?</tbody>'), ''),
        '(?s)<tr.*?</tr>') AS found
    FROM boards
), texts AS (
    SELECT lookup_id, place, [
        trim(replace(regexp_replace(cell, '<[^>]*>', '', 'g'), '&amp;', '&'), E' \t\r\n')
        FOR cell IN regexp_extract_all(markup, '(?s)<td.*?</td>')] AS cells
    FROM (SELECT lookup_id, unnest(found) AS markup, generate_subscripts(found, 1) AS place FROM bodies)
)
SELECT lookup_id, place,
    CASE WHEN len(cells) >= 5 THEN nullif(upper(cells[1]), '') END AS currency,
    cells[2] AS currency_name,
    try_cast(replace(cells[5], ',', '') AS DOUBLE) AS selling,
    CASE WHEN isfinite(selling) THEN selling END AS rate
FROM texts
