-- Each scoring request with its pair's clipped sales of month 33.
SELECT id, shop_id, item_id,
       least(greatest(coalesce(sum(item_cnt_day) FILTER (NOT isnan(item_cnt_day)), 0), 0), 20) AS item_cnt_month
FROM scoring_pairs
LEFT JOIN (SELECT * FROM daily_sales WHERE date_block_num = 33) USING (shop_id, item_id)
GROUP BY ALL
