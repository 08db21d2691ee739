-- The narrowest type of each column of each delivered sales file.
WITH declared (place, column_name, declared_type, low, high) AS (
    VALUES (1, 'date_block_num', 'int8', 0::DOUBLE, 33::DOUBLE),
           (2, 'shop_id', 'int8', 0, 59),
           (3, 'item_id', 'int16', 0, 22169),
           (4, 'item_price', 'float16', 0.07, 42980),
           (5, 'item_cnt_day', 'float16', 0, 669)
),
fields AS (
    SELECT file_id, unnest([1, 2, 3, 4, 5]) AS place, unnest(string_split(line_text, ',')) AS field
    FROM sales_csv_lines
    WHERE line_no > 1 AND len(string_split(line_text, ',')) = 5
),
summary AS (
    SELECT file_id, place,
           bool_and(regexp_full_match(field, '-?[0-9]+') AND try_cast(field AS BIGINT) IS NOT NULL) AS integers,
           bool_and(regexp_full_match(field, '-?[0-9]+(\.[0-9]+)?|NA|')) AS floats,
           min(try_cast(field AS DOUBLE)) AS smallest,
           max(try_cast(field AS DOUBLE)) AS largest
    FROM fields
    GROUP BY ALL
)
SELECT file_id, column_name,
       CASE
           WHEN integers AND smallest > -128 AND largest < 127 THEN 'int8'
           WHEN integers AND smallest > -32768 AND largest < 32767 THEN 'int16'
           WHEN integers AND smallest > -2147483648 AND largest < 2147483647 THEN 'int32'
           WHEN integers THEN 'int64'
           WHEN floats AND greatest(-smallest, largest) < 65504 THEN 'float16'
           WHEN floats AND greatest(-smallest, largest) < 3.4028234663852886e38 THEN 'float32'
           WHEN floats THEN 'float64'
           ELSE 'string'
       END AS inferred_type,
       inferred_type = declared_type AS as_declared
FROM summary
JOIN declared USING (place)
