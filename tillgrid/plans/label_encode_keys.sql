-- History and scoring rows with dense shop and item codes.
WITH keys AS (
    SELECT 'history' AS origin, date_block_num, shop_id, item_id FROM daily_sales
    UNION ALL
    SELECT 'scoring', 34, shop_id, item_id FROM scoring_pairs
)
SELECT *,
       if(shop_id IS NULL, NULL, dense_rank() OVER (ORDER BY shop_id NULLS LAST) - 1) AS shop_code,
       if(item_id IS NULL, NULL, dense_rank() OVER (ORDER BY item_id NULLS LAST) - 1) AS item_code
FROM keys
