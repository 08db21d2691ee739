-- The totals after all merges, computed from all rows at once.
SELECT date_block_num, shop_id, item_id,
       coalesce(sum(item_cnt_day) FILTER (NOT isnan(item_cnt_day)), 0) AS item_cnt_month, count(*) AS sale_rows,
       CASE count(*) FILTER (received_at < '2023-08-16')
           WHEN count(*) THEN 'unchanged' WHEN 0 THEN 'inserted' ELSE 'updated'
       END AS status
FROM daily_sales
WHERE date_block_num IS NOT NULL AND shop_id IS NOT NULL AND item_id IS NOT NULL
GROUP BY ALL
