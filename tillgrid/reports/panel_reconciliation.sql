-- Where the units of each month go between the raw sales and the panel.
WITH sales AS (
    SELECT * REPLACE (
        if(isnan(item_price), NULL, item_price) AS item_price,
        if(isnan(item_cnt_day), NULL, item_cnt_day) AS item_cnt_day
    )
    FROM daily_sales
),
raw AS (
    SELECT date_block_num, coalesce(sum(item_cnt_day), 0) AS raw_units FROM sales GROUP BY ALL
),
totals AS (
    SELECT date_block_num, sum(item_cnt_day) AS units
    FROM sales
    WHERE date_block_num BETWEEN 0 AND 33 AND shop_id IS NOT NULL AND item_id IS NOT NULL
    GROUP BY date_block_num, shop_id, item_id
)
SELECT date_block_num, raw_units, raw_units - coalesce(sum(units), 0) AS dropped_units,
       count(*) FILTER (units > 20) AS cells_above, coalesce(sum(units - 20) FILTER (units > 20), 0) AS units_cut,
       count(*) FILTER (units < 0) AS cells_below, coalesce(sum(-units) FILTER (units < 0), 0) AS units_raised,
       sum(least(greatest(coalesce(units, 0), 0), 20)) AS panel_units
FROM raw
LEFT JOIN totals USING (date_block_num)
GROUP BY date_block_num, raw_units
