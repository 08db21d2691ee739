-- Exponential smoothing of every series, month by month, under its best weight.
WITH RECURSIVE history AS (
    SELECT * REPLACE (
        if(isnan(item_price), NULL, item_price) AS item_price,
        if(isnan(item_cnt_day), NULL, item_cnt_day) AS item_cnt_day
    )
    FROM daily_sales
    WHERE date_block_num BETWEEN 0 AND 33 AND shop_id IS NOT NULL AND item_id IS NOT NULL
),
sold AS (
    SELECT date_block_num, shop_id, item_id, least(greatest(coalesce(sum(item_cnt_day), 0), 0), 20) AS target
    FROM history
    GROUP BY ALL
),
steps AS (
    SELECT shop_id, item_id, 34 - first_month AS series_months, unnest(range(1, 10)) / 10 AS alpha,
           first_month AS month, first_target AS level, 0::DOUBLE AS sse
    FROM (
        SELECT shop_id, item_id, min(date_block_num) AS first_month, arg_min(target, date_block_num) AS first_target
        FROM sold
        GROUP BY ALL
    )
    UNION ALL
    SELECT steps.shop_id, steps.item_id, series_months, alpha, month + 1,
           level + alpha * (coalesce(target, 0) - level), sse + pow(coalesce(target, 0) - level, 2)
    FROM steps
    LEFT JOIN sold ON sold.shop_id = steps.shop_id AND sold.item_id = steps.item_id AND date_block_num = month + 1
    WHERE month < 33
),
best AS (
    SELECT * FROM steps WHERE month = 33 QUALIFY sse <= min(sse) OVER (PARTITION BY shop_id, item_id) + 1e-9
)
SELECT shop_id, item_id, series_months, alpha, sse, level AS forecast
FROM best
QUALIFY alpha = min(alpha) OVER (PARTITION BY shop_id, item_id)
