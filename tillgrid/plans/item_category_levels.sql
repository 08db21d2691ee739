-- Every catalog item with its main and minor category code.
WITH levels AS (
    SELECT item_category_id,
           strpos(item_category_name, ' - ') AS cut,
           if(cut > 0, left(item_category_name, cut - 1), item_category_name) AS main_category,
           if(cut > 0, substr(item_category_name, cut + 3), item_category_name) AS minor_category
    FROM item_categories
),
level_codes AS (
    SELECT item_category_id,
           dense_rank() OVER (ORDER BY main_category) - 1 AS main_category_id,
           dense_rank() OVER (ORDER BY minor_category) - 1 AS minor_category_id
    FROM levels
    WHERE main_category IS NOT NULL
)
SELECT item_id, item_category_id, main_category_id, minor_category_id
FROM item_catalog
LEFT JOIN level_codes USING (item_category_id)
