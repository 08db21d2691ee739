-- Sales priced more than five times off their item's median.
SELECT date_block_num, shop_id, item_id, sale_date, item_price,
       median(item_price) OVER (PARTITION BY item_id) AS median_price,
       CASE
           WHEN item_price > 5 * median_price THEN 'high' WHEN median_price > 5 * item_price THEN 'low'
       END AS direction
FROM daily_sales
WHERE item_id IS NOT NULL AND isfinite(item_price) AND item_price > 0
QUALIFY direction IS NOT NULL
