-- Per history month and attribute, the distance between the shares of its values in the cells and in the scoring rows.
WITH sales AS (
    SELECT date_block_num, shop_id, item_id
    FROM daily_sales
    WHERE date_block_num BETWEEN 0 AND 33 AND shop_id IS NOT NULL AND item_id IS NOT NULL
),
cells AS (
    SELECT date_block_num, shop_id, item_id
    FROM (SELECT DISTINCT date_block_num, shop_id FROM sales)
    JOIN (SELECT DISTINCT date_block_num, item_id FROM sales) USING (date_block_num)
    UNION ALL
    SELECT 34, shop_id, item_id FROM scoring_pairs
),
levels AS (
    SELECT item_category_id,
           strpos(item_category_name, ' - ') AS cut,
           if(cut > 0, left(item_category_name, cut - 1), item_category_name) AS main_category,
           if(cut > 0, substr(item_category_name, cut + 3), item_category_name) AS minor_category
    FROM item_categories
),
described AS (
    SELECT date_block_num,
           unnest(['shop', 'item', 'category', 'city', 'main', 'minor']) AS attribute,
           unnest([shop_id::VARCHAR, item_id::VARCHAR, item_category_id::VARCHAR,
                   regexp_replace(split_part(shop_name, ' ', 1), '^!', ''), main_category, minor_category]) AS value
    FROM cells
    LEFT JOIN shops USING (shop_id)
    LEFT JOIN item_catalog USING (item_id)
    LEFT JOIN levels USING (item_category_id)
),
shares AS (
    SELECT date_block_num, attribute, value,
           (sum(count(*)) OVER (PARTITION BY date_block_num, attribute))::BIGINT AS cells,
           count(*) / cells AS share
    FROM described
    GROUP BY date_block_num, attribute, value
),
side_by_side AS (
    SELECT months.*, value,
           coalesce(sum(share) FILTER (shares.date_block_num = months.date_block_num), 0) AS history_share,
           coalesce(sum(share) FILTER (shares.date_block_num = 34), 0) AS scoring_share
    FROM (SELECT DISTINCT date_block_num, attribute, cells FROM shares WHERE date_block_num < 34) AS months
    JOIN shares ON shares.attribute = months.attribute AND shares.date_block_num IN (months.date_block_num, 34)
    GROUP BY ALL
)
SELECT date_block_num, attribute, cells,
       if(sum(scoring_share) > 0, sum(abs(history_share - scoring_share)) / 2, NULL) AS distance,
       if(sum(scoring_share) > 0, sum(if(history_share = 0, scoring_share, 0)), NULL) AS unseen_share
FROM side_by_side
GROUP BY ALL
