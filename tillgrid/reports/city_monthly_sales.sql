-- Each city's months beside the same months a year before.
WITH history AS (
    SELECT * REPLACE (
        if(isnan(item_price), NULL, item_price) AS item_price,
        if(isnan(item_cnt_day), NULL, item_cnt_day) AS item_cnt_day
    )
    FROM daily_sales
    WHERE date_block_num BETWEEN 0 AND 33 AND shop_id IS NOT NULL AND item_id IS NOT NULL
),
city_months AS (
    SELECT date_block_num, regexp_replace(string_split(shop_name, ' ')[1], '^!', '') AS city,
           count(DISTINCT shop_id) AS shop_count,
           coalesce(sum(item_cnt_day), 0) AS units,
           coalesce(sum(item_price * item_cnt_day), 0) AS revenue
    FROM history
    LEFT JOIN shops USING (shop_id)
    GROUP BY ALL
)
SELECT this.*, earlier.revenue AS revenue_year_before
FROM city_months AS this
LEFT JOIN city_months AS earlier
    ON earlier.city IS NOT DISTINCT FROM this.city AND earlier.date_block_num = this.date_block_num - 12
