-- Each shop's ten best-selling items of every month.
WITH history AS (
    SELECT * REPLACE (
        if(isnan(item_price), NULL, item_price) AS item_price,
        if(isnan(item_cnt_day), NULL, item_cnt_day) AS item_cnt_day
    )
    FROM daily_sales
    WHERE date_block_num BETWEEN 0 AND 33 AND shop_id IS NOT NULL AND item_id IS NOT NULL
),
sold AS (
    SELECT date_block_num, shop_id, item_id, sum(item_cnt_day) AS item_cnt_month
    FROM history
    GROUP BY ALL
    HAVING item_cnt_month > 0
)
SELECT date_block_num, shop_id,
       (row_number() OVER (shop_month ORDER BY item_cnt_month DESC, item_id))::INTEGER AS item_rank,
       item_id, item_name, item_cnt_month, item_cnt_month / sum(item_cnt_month) OVER shop_month AS share
FROM sold
LEFT JOIN item_catalog USING (item_id)
WINDOW shop_month AS (PARTITION BY date_block_num, shop_id)
QUALIFY item_rank <= 10
