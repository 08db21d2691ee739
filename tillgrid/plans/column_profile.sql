-- Counts and extremes of every input column.
WITH sales AS (
    SELECT * REPLACE (
        if(isnan(item_price), NULL, item_price) AS item_price,
        if(isnan(item_cnt_day), NULL, item_cnt_day) AS item_cnt_day
    )
    FROM daily_sales
),
profiles (table_name, column_name, row_count, present, distinct_values, min_value, max_value, negative) AS (
    SELECT 'daily_sales', 'date_block_num', count(*), count(date_block_num), count(DISTINCT date_block_num),
           min(date_block_num), max(date_block_num), count(*) FILTER (date_block_num < 0) FROM sales
    UNION ALL
    SELECT 'daily_sales', 'shop_id', count(*), count(shop_id), count(DISTINCT shop_id),
           min(shop_id), max(shop_id), count(*) FILTER (shop_id < 0) FROM sales
    UNION ALL
    SELECT 'daily_sales', 'item_id', count(*), count(item_id), count(DISTINCT item_id),
           min(item_id), max(item_id), count(*) FILTER (item_id < 0) FROM sales
    UNION ALL
    SELECT 'daily_sales', 'item_price', count(*), count(item_price), count(DISTINCT item_price),
           min(item_price), max(item_price), count(*) FILTER (item_price < 0) FROM sales
    UNION ALL
    SELECT 'daily_sales', 'item_cnt_day', count(*), count(item_cnt_day), count(DISTINCT item_cnt_day),
           min(item_cnt_day), max(item_cnt_day), count(*) FILTER (item_cnt_day < 0) FROM sales
    UNION ALL
    SELECT 'scoring_pairs', 'id', count(*), count(id), count(DISTINCT id),
           min(id), max(id), count(*) FILTER (id < 0) FROM scoring_pairs
    UNION ALL
    SELECT 'scoring_pairs', 'shop_id', count(*), count(shop_id), count(DISTINCT shop_id),
           min(shop_id), max(shop_id), count(*) FILTER (shop_id < 0) FROM scoring_pairs
    UNION ALL
    SELECT 'scoring_pairs', 'item_id', count(*), count(item_id), count(DISTINCT item_id),
           min(item_id), max(item_id), count(*) FILTER (item_id < 0) FROM scoring_pairs
    UNION ALL
    SELECT 'shops', 'shop_id', count(*), count(shop_id), count(DISTINCT shop_id),
           min(shop_id), max(shop_id), count(*) FILTER (shop_id < 0) FROM shops
    UNION ALL
    SELECT 'item_catalog', 'item_id', count(*), count(item_id), count(DISTINCT item_id),
           min(item_id), max(item_id), count(*) FILTER (item_id < 0) FROM item_catalog
    UNION ALL
    SELECT 'item_catalog', 'item_category_id', count(*), count(item_category_id), count(DISTINCT item_category_id),
           min(item_category_id), max(item_category_id), count(*) FILTER (item_category_id < 0) FROM item_catalog
    UNION ALL
    SELECT 'item_categories', 'item_category_id', count(*), count(item_category_id), count(DISTINCT item_category_id),
           min(item_category_id), max(item_category_id), count(*) FILTER (item_category_id < 0) FROM item_categories
    UNION ALL
    SELECT 'daily_sales', 'sale_date', count(*), count(sale_date),
           count(DISTINCT sale_date), NULL, NULL, NULL FROM daily_sales
    UNION ALL
    SELECT 'daily_sales', 'received_at', count(*), count(received_at),
           count(DISTINCT received_at), NULL, NULL, NULL FROM daily_sales
    UNION ALL
    SELECT 'shops', 'shop_name', count(*), count(shop_name),
           count(DISTINCT shop_name), NULL, NULL, NULL FROM shops
    UNION ALL
    SELECT 'item_catalog', 'item_name', count(*), count(item_name),
           count(DISTINCT item_name), NULL, NULL, NULL FROM item_catalog
    UNION ALL
    SELECT 'item_categories', 'item_category_name', count(*), count(item_category_name),
           count(DISTINCT item_category_name), NULL, NULL, NULL FROM item_categories
)
SELECT table_name, column_name, row_count, row_count - present AS missing, distinct_values,
       min_value, max_value, negative
FROM profiles
