-- Monthly units and revenue along the category hierarchy.
WITH history AS (
    SELECT * REPLACE (
        if(isnan(item_price), NULL, item_price) AS item_price,
        if(isnan(item_cnt_day), NULL, item_cnt_day) AS item_cnt_day
    )
    FROM daily_sales
    WHERE date_block_num BETWEEN 0 AND 33 AND shop_id IS NOT NULL AND item_id IS NOT NULL
),
levels AS (
    SELECT item_category_id,
           strpos(item_category_name, ' - ') AS cut,
           if(cut > 0, left(item_category_name, cut - 1), item_category_name) AS main_category,
           if(cut > 0, substr(item_category_name, cut + 3), item_category_name) AS minor_category
    FROM item_categories
)
SELECT date_block_num,
       CASE grouping(main_category, minor_category) WHEN 0 THEN 'minor' WHEN 1 THEN 'main' ELSE 'month' END AS level,
       main_category, minor_category,
       coalesce(sum(item_cnt_day), 0) AS units,
       coalesce(sum(item_price * item_cnt_day), 0) AS revenue,
       count(DISTINCT item_id) AS item_count
FROM history
LEFT JOIN item_catalog USING (item_id)
LEFT JOIN levels USING (item_category_id)
GROUP BY date_block_num, ROLLUP (main_category, minor_category)
