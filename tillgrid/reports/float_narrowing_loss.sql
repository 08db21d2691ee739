-- The error of storing price, units and revenue in narrower floats.
WITH sales AS (
    SELECT * REPLACE (
        if(isnan(item_price), NULL, item_price) AS item_price,
        if(isnan(item_cnt_day), NULL, item_cnt_day) AS item_cnt_day
    )
    FROM daily_sales
),
measures AS (
    SELECT unnest(['item_price', 'item_cnt_day', 'revenue']) AS measure,
           unnest([item_price, item_cnt_day, item_price * item_cnt_day]) AS value
    FROM (SELECT item_price, item_cnt_day FROM sales UNION ALL SELECT NULL, NULL)
),
converted AS (
    SELECT measure, value, pow(2, floor(log2(greatest(abs(value), pow(2, -14)))) - 10) AS spacing,
           unnest(['float16', 'float32']) AS float_type,
           unnest([
               if(abs(value) <= 65504, round_even(value / spacing, 0) * spacing, NULL),
               if(abs(value) <= 3.4028234663852886e38, try_cast(value AS FLOAT)::DOUBLE, NULL)
           ]) AS nearest
    FROM measures
)
SELECT measure, float_type, count(value) AS value_count, count(value) - count(nearest) AS too_large,
       count(*) FILTER (nearest <> value) AS changed,
       max(abs(nearest - value)) AS max_error, avg(abs(nearest - value)) AS mean_error
FROM converted
GROUP BY ALL
