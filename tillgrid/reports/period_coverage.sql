-- The size and density of every history month.
WITH history AS (
    SELECT * REPLACE (
        if(isnan(item_price), NULL, item_price) AS item_price,
        if(isnan(item_cnt_day), NULL, item_cnt_day) AS item_cnt_day
    )
    FROM daily_sales
    WHERE date_block_num BETWEEN 0 AND 33 AND shop_id IS NOT NULL AND item_id IS NOT NULL
),
dated AS (
    SELECT *, min(date_block_num) OVER (PARTITION BY shop_id) AS shop_start,
           min(date_block_num) OVER (PARTITION BY item_id) AS item_start
    FROM history
)
SELECT date_block_num, count(shop_id) AS sale_rows,
       count(DISTINCT shop_id) AS active_shops, count(DISTINCT item_id) AS active_items,
       active_shops * active_items AS grid_cells,
       count(DISTINCT (shop_id, item_id)) FILTER (shop_id IS NOT NULL) AS sold_cells,
       sold_cells / nullif(grid_cells, 0) AS density,
       count(DISTINCT shop_id) FILTER (shop_start = date_block_num) AS new_shops,
       count(DISTINCT item_id) FILTER (item_start = date_block_num) AS new_items
FROM (SELECT range::INTEGER AS date_block_num FROM range(34))
LEFT JOIN dated USING (date_block_num)
GROUP BY date_block_num
