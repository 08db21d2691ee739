-- Item codes in order of first batch, then id.
WITH occurrences AS (
    SELECT item_id, if(received_at < '2023-01-01', 0, 1) AS batch FROM daily_sales WHERE item_id IS NOT NULL
    UNION ALL
    SELECT item_id, 2 FROM scoring_pairs
)
SELECT item_id, row_number() OVER (ORDER BY min(batch), item_id) - 1 AS code, min(batch) AS batch
FROM occurrences
GROUP BY item_id
