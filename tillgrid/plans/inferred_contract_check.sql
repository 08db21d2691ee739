-- Later months of arrivals against the ranges learned before 2023.
WITH sales AS (
    SELECT * REPLACE (
        if(isnan(item_price), NULL, item_price) AS item_price,
        if(isnan(item_cnt_day), NULL, item_cnt_day) AS item_cnt_day
    )
    FROM daily_sales
),
fields AS (
    SELECT received_at,
           unnest(['int32', 'int64', 'int64', 'float64', 'float64']) AS learned_type,
           unnest(['date_block_num', 'shop_id', 'item_id', 'item_price', 'item_cnt_day']) AS column_name,
           unnest([date_block_num, shop_id, item_id, item_price, item_cnt_day]) AS value
    FROM sales
),
learned AS (
    SELECT column_name, min(value) AS learned_min, max(value) AS learned_max
    FROM fields
    WHERE received_at < '2023-01-01'
    GROUP BY ALL
)
SELECT date_trunc('month', received_at)::DATE AS batch_month, column_name, learned_type, learned_min, learned_max,
       count(value) AS checked,
       count(*) FILTER (value < learned_min) AS below,
       count(*) FILTER (value > learned_max) AS above
FROM fields
LEFT JOIN learned USING (column_name)
WHERE received_at >= '2023-01-01'
GROUP BY ALL
