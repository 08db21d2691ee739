-- The error of each baseline on all cells of each month.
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
last_month AS (SELECT * REPLACE (date_block_num + 1 AS date_block_num) FROM cells),
last_year AS (SELECT * REPLACE (date_block_num + 12 AS date_block_num) FROM cells),
item_mean AS (SELECT date_block_num, item_id, avg(target) AS target FROM last_month GROUP BY ALL),
predictions AS (
    SELECT date_block_num, cells.target,
           unnest(['zero', 'last_month', 'last_year', 'item_mean']) AS method,
           unnest([0, last_month.target, last_year.target, item_mean.target]) AS prediction
    FROM cells
    LEFT JOIN last_month USING (date_block_num, shop_id, item_id)
    LEFT JOIN last_year USING (date_block_num, shop_id, item_id)
    LEFT JOIN item_mean USING (date_block_num, item_id)
)
SELECT date_block_num, method, count(*) AS cells,
       sqrt(avg(pow(target - coalesce(prediction, 0), 2))) AS rmse, avg(abs(target - coalesce(prediction, 0))) AS mae
FROM predictions
WHERE date_block_num >= if(method = 'last_year', 12, 1)
GROUP BY ALL
