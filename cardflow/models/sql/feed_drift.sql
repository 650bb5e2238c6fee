WITH sides AS (
    SELECT false AS recent, amount, mcc, use_chip, clock, errors, merchant_state, zip FROM history
    UNION ALL
    SELECT true, amount, mcc, use_chip, clock, errors, merchant_state, zip FROM feed WHERE readable
), banded AS (
    SELECT *, hour(clock) // 3 * 3 AS from_hour,
        1 << floor(log2(least(greatest(amount, 1), 4096)))::INT AS from_usd
    FROM sides
), described AS (
    SELECT recent,
        unnest(['amount', 'category', 'cents', 'channel', 'hour', 'outcome', 'place']) AS trait,
        unnest([
            CASE WHEN amount < 0 THEN 'refund' WHEN amount < 1 THEN 'under $1'
                WHEN amount < 4096 THEN '$' || from_usd || '-' || 2 * from_usd
                WHEN amount >= 4096 THEN 'from $4096' END,
            mcc,
            if(amount = round(amount), 'none', 'some'),
            use_chip,
            from_hour || '-' || (from_hour + 3),
            if(errors IS NULL, 'approved', 'declined'),
            CASE WHEN merchant_state IS NULL THEN 'remote'
                WHEN zip IS NULL THEN 'abroad' ELSE 'domestic' END
        ]) AS seen
    FROM banded
), counts AS (
    SELECT trait, coalesce(seen, 'unknown') AS "value",
        count(*) FILTER (NOT recent) AS past_count, count(*) FILTER (recent) AS recent_count
    FROM described
    GROUP BY ALL
), shares AS (
    SELECT *, (past_count + 0.5::DOUBLE) / (sum(past_count) OVER each_trait + 1) AS p,
        (recent_count + 0.5::DOUBLE) / (sum(recent_count) OVER each_trait + 1) AS q
    FROM counts
    WINDOW each_trait AS (PARTITION BY trait)
)
SELECT trait, count(*) AS value_count, count(*) FILTER (past_count = 0) AS new_value_count,
    sum((q - p) * ln(q / p)) AS stability_index,
    first("value" ORDER BY (q - p) * ln(q / p) DESC, "value") AS most_shifted
FROM shares
GROUP BY trait
