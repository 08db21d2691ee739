-- Correlation of monthly units with price and with revenue.
WITH history AS (
    SELECT * REPLACE (
        if(isnan(item_price), NULL, item_price) AS item_price,
        if(isnan(item_cnt_day), NULL, item_cnt_day) AS item_cnt_day
    )
    FROM daily_sales
    WHERE date_block_num BETWEEN 0 AND 33 AND shop_id IS NOT NULL AND item_id IS NOT NULL
),
cells AS (
    SELECT item_id, sum(item_cnt_day) AS units, avg(item_price) AS price, sum(item_price * item_cnt_day) AS revenue
    FROM history
    WHERE item_price IS NOT NULL AND item_cnt_day IS NOT NULL
    GROUP BY date_block_num, shop_id, item_id
),
correlations AS (
    SELECT if(grouping(item_category_id) = 1, 'all', 'category') AS scope, item_category_id, count(*) AS cells,
           if(least(max(units) - min(units), max(price) - min(price)) >= 1e-6, corr(units, price), NULL) AS with_price,
           if(least(max(units) - min(units), max(revenue) - min(revenue)) >= 1e-6, corr(units, revenue), NULL)
               AS with_revenue
    FROM cells
    LEFT JOIN item_catalog USING (item_id)
    GROUP BY ROLLUP (item_category_id)
)
SELECT scope, item_category_id, cells,
       if(abs(with_price) < 1e-6, 0, with_price) AS price_corr,
       if(abs(with_revenue) < 1e-6, 0, with_revenue) AS revenue_corr
FROM correlations
