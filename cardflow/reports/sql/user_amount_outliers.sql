WITH purchases AS (
    SELECT * FROM history WHERE successful AND amount > 0
), medians AS (
    SELECT user_id, list(amount ORDER BY amount)[(count(*) + 1) // 2] AS median_amount
    FROM purchases
    GROUP BY user_id
    HAVING count(*) >= 10
)
SELECT user_id, card, transaction_date, merchant_name, amount, median_amount
FROM purchases JOIN medians USING (user_id)
WHERE amount > 16 * median_amount
