-- How much history each scoring request has.
WITH history AS (
    SELECT * REPLACE (
        if(isnan(item_price), NULL, item_price) AS item_price,
        if(isnan(item_cnt_day), NULL, item_cnt_day) AS item_cnt_day
    )
    FROM daily_sales
    WHERE date_block_num BETWEEN 0 AND 33 AND shop_id IS NOT NULL AND item_id IS NOT NULL
),
pairs AS (
    SELECT shop_id, item_id, count(DISTINCT date_block_num)::INTEGER AS months_seen, max(date_block_num) AS last_month
    FROM history
    GROUP BY ALL
)
SELECT id, shop_id, item_id,
       CASE
           WHEN last_month IS NOT NULL THEN 'seen_pair'
           WHEN shop_id IN (SELECT shop_id FROM history) AND item_id IN (SELECT item_id FROM history) THEN 'new_pair'
           WHEN shop_id IN (SELECT shop_id FROM history) THEN 'new_item'
           WHEN item_id IN (SELECT item_id FROM history) THEN 'new_shop'
           ELSE 'new_both'
       END AS status,
       coalesce(months_seen, 0) AS months_seen, last_month
FROM scoring_pairs
LEFT JOIN pairs USING (shop_id, item_id)
