-- Monthly totals under merged shop ids.
WITH history AS (
    SELECT * REPLACE (
        if(isnan(item_price), NULL, item_price) AS item_price,
        if(isnan(item_cnt_day), NULL, item_cnt_day) AS item_cnt_day
    )
    FROM daily_sales
    WHERE date_block_num BETWEEN 0 AND 33 AND shop_id IS NOT NULL AND item_id IS NOT NULL
),
aliases AS (
    SELECT shop_id, min(shop_id) OVER (PARTITION BY name_key) AS merged
    FROM (SELECT shop_id, regexp_replace(lower(shop_name), '[^\p{L}\p{Nd}]', '', 'g') AS name_key FROM shops)
    WHERE name_key <> ''
)
SELECT date_block_num, coalesce(merged, history.shop_id) AS shop_id, item_id,
       coalesce(sum(item_cnt_day), 0) AS item_cnt_month, count(*) FILTER (merged <> history.shop_id) AS moved_rows
FROM history
LEFT JOIN aliases USING (shop_id)
GROUP BY 1, 2, 3
