-- Sales that occur more than once.
WITH sales AS (
    SELECT * REPLACE (
        if(isnan(item_price), NULL, item_price) AS item_price,
        if(isnan(item_cnt_day), NULL, item_cnt_day) AS item_cnt_day
    )
    FROM daily_sales
)
SELECT * EXCLUDE (received_at), count(*) AS copies, count(DISTINCT received_at) AS arrivals
FROM sales
GROUP BY ALL
HAVING copies > 1
