-- Violations of each rule in the raw sales.
WITH sales AS (
    SELECT * REPLACE (
        if(isnan(item_price), NULL, item_price) AS item_price,
        if(isnan(item_cnt_day), NULL, item_cnt_day) AS item_cnt_day
    )
    FROM daily_sales
),
declared (place, column_name, declared_type, low, high) AS (
    VALUES (1, 'date_block_num', 'int8', 0::DOUBLE, 33::DOUBLE),
           (2, 'shop_id', 'int8', 0, 59),
           (3, 'item_id', 'int16', 0, 22169),
           (4, 'item_price', 'float16', 0.07, 42980),
           (5, 'item_cnt_day', 'float16', 0, 669)
),
fields AS (
    SELECT unnest(['date_block_num', 'shop_id', 'item_id', 'item_price', 'item_cnt_day']) AS column_name,
           unnest([date_block_num, shop_id, item_id, item_price, item_cnt_day]) AS value
    FROM sales
),
counts AS (
    SELECT declared.column_name,
           count(*) FILTER (value NOT BETWEEN low AND high) AS outside,
           count(*) FILTER (value < 0) AS negative,
           count(fields.column_name) - count(value) AS missing
    FROM declared
    LEFT JOIN fields USING (column_name)
    GROUP BY ALL
)
SELECT unnest(['range', 'negative', 'missing']) AS rule, column_name, unnest([outside, negative, missing]) AS violations
FROM counts
UNION ALL SELECT 'missing', 'sale_date', count(*) - count(sale_date) FROM sales
UNION ALL SELECT 'missing', 'received_at', count(*) - count(received_at) FROM sales
UNION ALL SELECT 'duplicate', '*', (SELECT count(*) FROM sales) - count(*) FROM (SELECT DISTINCT * FROM sales)
