-- Every history cell with the same pair's earlier targets.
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
)
SELECT *,
       coalesce(max(target) OVER (pair RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING), 0) AS lag_1,
       coalesce(max(target) OVER (pair RANGE BETWEEN 2 PRECEDING AND 2 PRECEDING), 0) AS lag_2,
       coalesce(max(target) OVER (pair RANGE BETWEEN 3 PRECEDING AND 3 PRECEDING), 0) AS lag_3,
       coalesce(max(target) OVER (pair RANGE BETWEEN 12 PRECEDING AND 12 PRECEDING), 0) AS lag_12
FROM cells
WINDOW pair AS (PARTITION BY shop_id, item_id ORDER BY date_block_num)
