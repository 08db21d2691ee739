-- Every sales row with its revenue.
WITH sales AS (
    SELECT * REPLACE (
        if(isnan(item_price), NULL, item_price) AS item_price,
        if(isnan(item_cnt_day), NULL, item_cnt_day) AS item_cnt_day
    )
    FROM daily_sales
)
SELECT * EXCLUDE (received_at), item_price * item_cnt_day AS revenue
FROM sales
