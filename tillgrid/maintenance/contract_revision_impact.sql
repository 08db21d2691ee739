-- Per month, how many sales rows and units would go from each verdict to each other under the revised contract.
WITH sales AS (
    SELECT * REPLACE (
        if(isnan(item_price), NULL, item_price) AS item_price,
        if(isnan(item_cnt_day), NULL, item_cnt_day) AS item_cnt_day
    )
    FROM daily_sales
),
unrevised_rules AS (
    SELECT *,
           CASE
               WHEN item_id NOT BETWEEN 0 AND (SELECT max(item_id) FROM item_catalog)
                 OR item_cnt_day NOT BETWEEN 0 AND 669 THEN 'range'
               WHEN date_block_num IS NULL OR shop_id IS NULL OR item_id IS NULL OR item_price IS NULL
                 OR item_cnt_day IS NULL OR sale_date IS NULL OR received_at IS NULL THEN 'missing'
               WHEN row_number() OVER (
                   PARTITION BY date_block_num, shop_id, item_id, item_price, item_cnt_day, sale_date, received_at
               ) > 1 THEN 'duplicate'
               ELSE 'accepted'
           END AS verdict
    FROM sales
)
SELECT date_block_num,
       if(date_block_num NOT BETWEEN 0 AND 33 OR shop_id NOT BETWEEN 0 AND 59 OR item_price NOT BETWEEN 0.07 AND 42980,
          'range', verdict) AS old_verdict,
       if(date_block_num NOT BETWEEN 0 AND 34 OR shop_id NOT BETWEEN 0 AND 61 OR item_price NOT BETWEEN 1 AND 100000,
          'range', verdict) AS new_verdict,
       count(*) AS row_count,
       sum(item_cnt_day) AS units
FROM unrevised_rules
WHERE old_verdict <> new_verdict
GROUP BY ALL
