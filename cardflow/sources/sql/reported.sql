-- The part of the history that the cumulative reports cover.
SELECT * FROM history WHERE transaction_date BETWEEN DATE '2002-09-01' AND DATE '2003-12-31'
