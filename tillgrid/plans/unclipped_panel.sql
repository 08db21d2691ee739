-- Every history cell with its unclipped units.
WITH history AS (
    SELECT * REPLACE (
        if(isnan(item_price), NULL, item_price) AS item_price,
        if(isnan(item_cnt_day), NULL, item_cnt_day) AS item_cnt_day
    )
    FROM daily_sales
    WHERE date_block_num BETWEEN 0 AND 33 AND shop_id IS NOT NULL AND item_id IS NOT NULL
)
SELECT date_block_num, shop_id, item_id, coalesce(sum(item_cnt_day), 0) AS item_cnt_month
FROM (SELECT DISTINCT date_block_num, shop_id FROM history)
JOIN (SELECT DISTINCT date_block_num, item_id FROM history) USING (date_block_num)
LEFT JOIN history USING (date_block_num, shop_id, item_id)
GROUP BY ALL
