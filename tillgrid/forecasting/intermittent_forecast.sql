-- Smoothed demand size and interval of every series, as weighted sums.
WITH history AS (
    SELECT * REPLACE (
        if(isnan(item_price), NULL, item_price) AS item_price,
        if(isnan(item_cnt_day), NULL, item_cnt_day) AS item_cnt_day
    )
    FROM daily_sales
    WHERE date_block_num BETWEEN 0 AND 33 AND shop_id IS NOT NULL AND item_id IS NOT NULL
),
totals AS (
    SELECT date_block_num, shop_id, item_id, least(coalesce(sum(item_cnt_day), 0), 20) AS demand,
           min(date_block_num) OVER (PARTITION BY item_id) AS launch
    FROM history
    GROUP BY date_block_num, shop_id, item_id
),
demands AS (
    SELECT shop_id, item_id, demand,
           date_block_num - coalesce(lag(date_block_num) OVER (pair ORDER BY date_block_num), launch - 1) AS months,
           if(row_number() OVER (pair ORDER BY date_block_num) = 1, 1, 0.1)
               * pow(0.9, row_number() OVER (pair ORDER BY date_block_num DESC) - 1) AS weight
    FROM totals
    WHERE demand > 0
    WINDOW pair AS (PARTITION BY shop_id, item_id)
)
SELECT shop_id, item_id, count(*)::INTEGER AS demand_months,
       sum(weight * demand) AS demand_size, sum(weight * months) AS demand_interval,
       demand_size / demand_interval AS forecast
FROM demands
GROUP BY shop_id, item_id
