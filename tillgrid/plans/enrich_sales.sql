-- Every sales row with its shop, item and category attributes.
WITH sales AS (
    SELECT * REPLACE (
        if(isnan(item_price), NULL, item_price) AS item_price,
        if(isnan(item_cnt_day), NULL, item_cnt_day) AS item_cnt_day
    )
    FROM daily_sales
)
SELECT sales.* EXCLUDE (received_at), shop_name, item_name, item_catalog.item_category_id, item_category_name
FROM sales
LEFT JOIN shops USING (shop_id)
LEFT JOIN item_catalog USING (item_id)
LEFT JOIN item_categories USING (item_category_id)
