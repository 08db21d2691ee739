-- Every cell and scoring pair with the mean targets, prices and revenue of earlier months.
WITH sales AS (
    SELECT date_block_num, shop_id, item_id,
           if(isnan(item_price), NULL, item_price) AS price,
           if(isnan(item_cnt_day), NULL, item_cnt_day) AS units
    FROM daily_sales
    WHERE date_block_num BETWEEN 0 AND 33 AND shop_id IS NOT NULL AND item_id IS NOT NULL
),
grid AS (
    SELECT date_block_num, shop_id, item_id
    FROM (SELECT DISTINCT date_block_num, shop_id FROM sales)
    JOIN (SELECT DISTINCT date_block_num, item_id FROM sales) USING (date_block_num)
    UNION
    SELECT 34, shop_id, item_id FROM scoring_pairs
),
cells AS (
    SELECT grid.*, coalesce(item_category_id::VARCHAR, 'none') AS category,
           least(greatest(coalesce(sum(units), 0), 0), 20) AS target
    FROM grid
    LEFT JOIN sales USING (date_block_num, shop_id, item_id)
    LEFT JOIN item_catalog USING (item_id)
    GROUP BY ALL
),
-- Every cell and every price once more for each later month, and every sale for the month after its own.
known_cells AS (
    SELECT * REPLACE (unnest(range(date_block_num + 1, 35)) AS date_block_num) FROM cells
),
prices AS (
    SELECT date_block_num AS priced_in, shop_id, item_id, avg(price) AS price
    FROM sales
    WHERE price IS NOT NULL
    GROUP BY date_block_num, item_id, ROLLUP (shop_id)
),
last_prices AS (
    SELECT date_block_num, shop_id, item_id, arg_max(price, priced_in) AS price
    FROM (SELECT *, unnest(range(priced_in + 1, 35)) AS date_block_num FROM prices)
    GROUP BY ALL
),
recent AS (
    SELECT date_block_num + 1 AS date_block_num, shop_id, item_id, price * units AS revenue FROM sales
)
SELECT date_block_num, shop_id, item_id, target, shop_mean, item_mean, shop_category_mean,
       pair_last_price, item_last_price, coalesce(of_shop, 0) AS shop_revenue, coalesce(of_item, 0) AS item_revenue
FROM cells
LEFT JOIN (SELECT date_block_num, shop_id, avg(target) AS shop_mean FROM known_cells GROUP BY ALL)
    USING (date_block_num, shop_id)
LEFT JOIN (SELECT date_block_num, item_id, avg(target) AS item_mean FROM known_cells GROUP BY ALL)
    USING (date_block_num, item_id)
LEFT JOIN (SELECT date_block_num, shop_id, category, avg(target) AS shop_category_mean FROM known_cells GROUP BY ALL)
    USING (date_block_num, shop_id, category)
LEFT JOIN (SELECT date_block_num, shop_id, item_id, price AS pair_last_price FROM last_prices)
    USING (date_block_num, shop_id, item_id)
LEFT JOIN (SELECT date_block_num, item_id, price AS item_last_price FROM last_prices WHERE shop_id IS NULL)
    USING (date_block_num, item_id)
LEFT JOIN (SELECT date_block_num, shop_id, sum(revenue) AS of_shop FROM recent GROUP BY ALL)
    USING (date_block_num, shop_id)
LEFT JOIN (SELECT date_block_num, item_id, sum(revenue) AS of_item FROM recent GROUP BY ALL)
    USING (date_block_num, item_id)
