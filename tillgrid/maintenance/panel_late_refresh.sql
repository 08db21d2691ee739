-- The cells that differ between the panel at the cutoff and that of all rows.
WITH history AS (
    SELECT * REPLACE (
        if(isnan(item_price), NULL, item_price) AS item_price,
        if(isnan(item_cnt_day), NULL, item_cnt_day) AS item_cnt_day
    )
    FROM daily_sales
    WHERE date_block_num BETWEEN 0 AND 33 AND shop_id IS NOT NULL AND item_id IS NOT NULL
),
cells AS (
    SELECT date_block_num, shop_id, item_id, least(greatest(coalesce(sum(item_cnt_day), 0), 0), 20) AS target
    FROM (SELECT DISTINCT date_block_num, shop_id FROM history)
    JOIN (SELECT DISTINCT date_block_num, item_id FROM history) USING (date_block_num)
    LEFT JOIN history USING (date_block_num, shop_id, item_id)
    GROUP BY ALL
),
old_history AS (
    SELECT * FROM history WHERE received_at < '2023-10-16'
),
old_cells AS (
    SELECT date_block_num, shop_id, item_id, least(greatest(coalesce(sum(item_cnt_day), 0), 0), 20) AS target
    FROM (SELECT DISTINCT date_block_num, shop_id FROM old_history)
    JOIN (SELECT DISTINCT date_block_num, item_id FROM old_history) USING (date_block_num)
    LEFT JOIN old_history USING (date_block_num, shop_id, item_id)
    GROUP BY ALL
)
SELECT date_block_num, shop_id, item_id, if(old_cells.target IS NULL, 'inserted', 'updated') AS action,
       old_cells.target AS old_target, cells.target AS new_target
FROM cells
LEFT JOIN old_cells USING (date_block_num, shop_id, item_id)
WHERE old_target IS DISTINCT FROM new_target
