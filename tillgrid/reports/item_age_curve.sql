-- The mean target by category and item age.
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
launches AS (
    SELECT item_id, min(date_block_num) AS launch FROM history GROUP BY ALL HAVING launch > 0
)
SELECT item_category_id, date_block_num - launch AS age_months,
       count(DISTINCT item_id) AS item_count, count(*) AS cells, avg(target) AS mean_target
FROM cells
JOIN launches USING (item_id)
LEFT JOIN item_catalog USING (item_id)
GROUP BY ALL
