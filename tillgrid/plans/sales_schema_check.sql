-- The narrowest type of each sales field beside its declared one.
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
)
SELECT column_name, declared_type,
       CASE
           WHEN place > 3 AND max(abs(value)) < 65504 THEN 'float16'
           WHEN place > 3 AND max(abs(value)) < 3.4028234663852886e38 THEN 'float32'
           WHEN place > 3 THEN 'float64'
           WHEN min(value) > -128 AND max(value) < 127 THEN 'int8'
           WHEN min(value) > -32768 AND max(value) < 32767 THEN 'int16'
           WHEN place = 1 OR (min(value) > -2147483648 AND max(value) < 2147483647) THEN 'int32'
           ELSE 'int64'
       END AS found_type,
       if(found_type = declared_type, 'ok', 'mistyped') AS verdict
FROM declared
LEFT JOIN fields USING (column_name)
GROUP BY place, column_name, declared_type
