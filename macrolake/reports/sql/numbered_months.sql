-- The fact with a month number that rises by one from each calendar month to the next.
SELECT *, month_key // 10000 * 12 + month_key // 100 % 100 AS month_no FROM gold_monthly
