-- The rejected sales rows with their first reason.
WITH sales AS (
    SELECT * REPLACE (
        if(isnan(item_price), NULL, item_price) AS item_price,
        if(isnan(item_cnt_day), NULL, item_cnt_day) AS item_cnt_day
    )
    FROM daily_sales
),
judged AS (
    SELECT *,
           CASE
               WHEN date_block_num NOT BETWEEN 0 AND 33 THEN 'date_block_num'
               WHEN shop_id NOT BETWEEN 0 AND 59 THEN 'shop_id'
               WHEN item_id NOT BETWEEN 0 AND (SELECT max(item_id) FROM item_catalog) THEN 'item_id'
               WHEN item_price NOT BETWEEN 0.07 AND 42980 THEN 'item_price'
               WHEN item_cnt_day NOT BETWEEN 0 AND 669 THEN 'item_cnt_day'
           END AS outside,
           CASE
               WHEN date_block_num IS NULL THEN 'date_block_num'
               WHEN shop_id IS NULL THEN 'shop_id'
               WHEN item_id IS NULL THEN 'item_id'
               WHEN item_price IS NULL THEN 'item_price'
               WHEN item_cnt_day IS NULL THEN 'item_cnt_day'
               WHEN sale_date IS NULL THEN 'sale_date'
               WHEN received_at IS NULL THEN 'received_at'
           END AS missing,
           row_number() OVER (
               PARTITION BY date_block_num, shop_id, item_id, item_price, item_cnt_day, sale_date, received_at
           ) AS copy_number
    FROM sales
)
SELECT * EXCLUDE (outside, missing, copy_number),
       CASE
           WHEN outside IS NOT NULL THEN 'range' WHEN missing IS NOT NULL THEN 'missing' ELSE 'duplicate'
       END AS reason,
       coalesce(outside, missing) AS column_name
FROM judged
WHERE column_name IS NOT NULL OR copy_number > 1
