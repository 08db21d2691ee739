-- The size of each input's numbers before and after narrowing.
WITH sales AS (
    SELECT * REPLACE (
        if(isnan(item_price), NULL, item_price) AS item_price,
        if(isnan(item_cnt_day), NULL, item_cnt_day) AS item_cnt_day
    )
    FROM daily_sales
),
extremes (table_name, column_name, stored, row_count, min_value, max_value) AS (
    SELECT 'daily_sales', 'date_block_num', typeof(min(date_block_num)), count(*),
           min(date_block_num)::DOUBLE, max(date_block_num)::DOUBLE FROM sales
    UNION ALL
    SELECT 'daily_sales', 'shop_id', typeof(min(shop_id)), count(*),
           min(shop_id)::DOUBLE, max(shop_id)::DOUBLE FROM sales
    UNION ALL
    SELECT 'daily_sales', 'item_id', typeof(min(item_id)), count(*),
           min(item_id)::DOUBLE, max(item_id)::DOUBLE FROM sales
    UNION ALL
    SELECT 'daily_sales', 'item_price', typeof(min(item_price)), count(*),
           min(item_price)::DOUBLE, max(item_price)::DOUBLE FROM sales
    UNION ALL
    SELECT 'daily_sales', 'item_cnt_day', typeof(min(item_cnt_day)), count(*),
           min(item_cnt_day)::DOUBLE, max(item_cnt_day)::DOUBLE FROM sales
    UNION ALL
    SELECT 'scoring_pairs', 'id', typeof(min(id)), count(*),
           min(id)::DOUBLE, max(id)::DOUBLE FROM scoring_pairs
    UNION ALL
    SELECT 'scoring_pairs', 'shop_id', typeof(min(shop_id)), count(*),
           min(shop_id)::DOUBLE, max(shop_id)::DOUBLE FROM scoring_pairs
    UNION ALL
    SELECT 'scoring_pairs', 'item_id', typeof(min(item_id)), count(*),
           min(item_id)::DOUBLE, max(item_id)::DOUBLE FROM scoring_pairs
    UNION ALL
    SELECT 'shops', 'shop_id', typeof(min(shop_id)), count(*),
           min(shop_id)::DOUBLE, max(shop_id)::DOUBLE FROM shops
    UNION ALL
    SELECT 'item_catalog', 'item_id', typeof(min(item_id)), count(*),
           min(item_id)::DOUBLE, max(item_id)::DOUBLE FROM item_catalog
    UNION ALL
    SELECT 'item_catalog', 'item_category_id', typeof(min(item_category_id)), count(*),
           min(item_category_id)::DOUBLE, max(item_category_id)::DOUBLE FROM item_catalog
    UNION ALL
    SELECT 'item_categories', 'item_category_id', typeof(min(item_category_id)), count(*),
           min(item_category_id)::DOUBLE, max(item_category_id)::DOUBLE FROM item_categories
),
choices AS (
    SELECT *,
           CASE stored WHEN 'INTEGER' THEN 'int32' WHEN 'BIGINT' THEN 'int64' ELSE 'float64' END AS source_type,
           CASE
               WHEN stored = 'DOUBLE' AND greatest(-min_value, max_value) < 65504 THEN 'float16'
               WHEN stored = 'DOUBLE' AND greatest(-min_value, max_value) < 3.4028234663852886e38 THEN 'float32'
               WHEN stored = 'DOUBLE' THEN 'float64'
               WHEN min_value > -128 AND max_value < 127 THEN 'int8'
               WHEN min_value > -32768 AND max_value < 32767 THEN 'int16'
               WHEN min_value > -2147483648 AND max_value < 2147483647 THEN 'int32'
               ELSE source_type
           END AS narrow_type
    FROM extremes
),
widths (name, bytes) AS (
    VALUES ('int8', 1), ('int16', 2), ('int32', 4), ('int64', 8), ('float16', 4), ('float32', 4), ('float64', 8)
)
SELECT table_name, row_count,
       (row_count * sum(wide.bytes))::BIGINT AS bytes_before,
       (row_count * sum(narrow.bytes))::BIGINT AS bytes_after,
       100::DOUBLE * (bytes_before - bytes_after) / nullif(bytes_before, 0) AS percent_saved
FROM choices
JOIN widths AS wide ON wide.name = source_type
JOIN widths AS narrow ON narrow.name = narrow_type
GROUP BY table_name, row_count
