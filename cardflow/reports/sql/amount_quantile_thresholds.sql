WITH amounts AS (
    SELECT list(vnd ORDER BY vnd) AS sorted, count(*) AS n,
        unnest([500, 750, 900, 950, 990, 999]) AS per_mille
    FROM reported
    WHERE successful AND vnd IS NOT NULL
), neighbours AS (
    SELECT *, (n - 1) * per_mille // 1000 AS below,
        sorted[below + 1] AS low, coalesce(sorted[below + 2], low) AS high
    FROM amounts
    WHERE n > 0
)
SELECT per_mille, low + (high - low) * ((n - 1) * per_mille % 1000 / 1000) AS threshold,
    len([v FOR v IN sorted IF v > low]) AS count_big_amount, n AS amount_count
FROM neighbours
