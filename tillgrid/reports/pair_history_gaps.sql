-- The gaps in each shop and item series.
WITH history AS (
    SELECT * REPLACE (
        if(isnan(item_price), NULL, item_price) AS item_price,
        if(isnan(item_cnt_day), NULL, item_cnt_day) AS item_cnt_day
    )
    FROM daily_sales
    WHERE date_block_num BETWEEN 0 AND 33 AND shop_id IS NOT NULL AND item_id IS NOT NULL
),
cells AS (
    SELECT date_block_num, shop_id, item_id, least(greatest(coalesce(sum(item_cnt_day), 0), 0), 20) AS target
    FROM (SELECT DISTINCT date_block_num, shop_id FROM history)
    JOIN (SELECT DISTINCT date_block_num, item_id FROM history) USING (date_block_num)
    LEFT JOIN history USING (date_block_num, shop_id, item_id)
    GROUP BY ALL
),
steps AS (
    SELECT *,
           date_block_num - lag(date_block_num) OVER (PARTITION BY shop_id, item_id ORDER BY date_block_num) - 1 AS gap
    FROM (SELECT DISTINCT date_block_num, shop_id, item_id FROM history)
),
pairs AS (
    SELECT shop_id, item_id, min(date_block_num) AS first_month, max(date_block_num) AS last_month,
           count(*)::INTEGER AS months_seen, coalesce(sum(gap), 0)::INTEGER AS gap_months,
           coalesce(max(gap), 0) AS longest_gap
    FROM steps
    GROUP BY ALL
)
SELECT pairs.*, (count(*) - any_value(months_seen))::INTEGER AS filled_months
FROM pairs
JOIN cells USING (shop_id, item_id)
WHERE date_block_num BETWEEN first_month AND last_month
GROUP BY ALL
