-- Bad, repeated and late rows per month and shop.
WITH sales AS (
    SELECT * REPLACE (
        if(isnan(item_price), NULL, item_price) AS item_price,
        if(isnan(item_cnt_day), NULL, item_cnt_day) AS item_cnt_day
    )
    FROM daily_sales
)
SELECT date_block_num, shop_id, count(*) AS row_count,
       count(*) FILTER (item_price NOT BETWEEN 0.07 AND 42980 OR item_cnt_day NOT BETWEEN 0 AND 669) AS range_rows,
       count(*) FILTER (
           date_block_num IS NULL OR shop_id IS NULL OR item_id IS NULL OR item_price IS NULL
           OR item_cnt_day IS NULL OR sale_date IS NULL OR received_at IS NULL
       ) AS missing_rows,
       count(*) - count(DISTINCT (item_id, item_price, item_cnt_day, sale_date, received_at)) AS duplicate_rows,
       count(*) FILTER (received_at::DATE - sale_date >= 2) AS late_rows
FROM sales
GROUP BY date_block_num, shop_id
