-- Ids that their dimension table lacks.
WITH unmatched (table_name, column_name, orphan_id) AS (
    SELECT 'daily_sales', 'shop_id', shop_id
    FROM daily_sales ANTI JOIN shops USING (shop_id)
    UNION ALL
    SELECT 'daily_sales', 'item_id', item_id
    FROM daily_sales ANTI JOIN item_catalog USING (item_id)
    UNION ALL
    SELECT 'scoring_pairs', 'shop_id', shop_id
    FROM scoring_pairs ANTI JOIN shops USING (shop_id)
    UNION ALL
    SELECT 'scoring_pairs', 'item_id', item_id
    FROM scoring_pairs ANTI JOIN item_catalog USING (item_id)
    UNION ALL
    SELECT 'item_catalog', 'item_category_id', item_category_id
    FROM item_catalog ANTI JOIN item_categories USING (item_category_id)
)
SELECT *, count(*) AS row_count
FROM unmatched
WHERE orphan_id IS NOT NULL
GROUP BY ALL
