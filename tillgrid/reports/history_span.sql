-- The months that occur in the raw sales.
SELECT count(DISTINCT date_block_num) AS months, min(date_block_num) AS first_month, max(date_block_num) AS last_month,
       coalesce(first_month = 0 AND last_month = months - 1, false) AS unbroken_from_zero
FROM daily_sales
