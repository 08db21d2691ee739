-- Unclipped units per month, shop and item.
SELECT date_block_num, shop_id, item_id,
       coalesce(sum(item_cnt_day) FILTER (NOT isnan(item_cnt_day)), 0) AS item_cnt_month
FROM daily_sales
WHERE date_block_num IS NOT NULL AND shop_id IS NOT NULL AND item_id IS NOT NULL
GROUP BY ALL
