-- The cells of months 33 and 34 before and after the rollover.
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
earlier AS (
    SELECT DISTINCT 33 AS date_block_num, shop_id, item_id, true AS existed FROM scoring_pairs
),
later AS (
    SELECT * FROM cells WHERE date_block_num = 33
    UNION
    SELECT 34, shop_id, item_id, 0 FROM scoring_pairs
)
SELECT date_block_num, shop_id, item_id,
       CASE WHEN existed IS NULL THEN 'inserted' WHEN target IS NULL THEN 'deleted' ELSE 'updated' END AS action, target
FROM earlier
FULL JOIN later USING (date_block_num, shop_id, item_id)
