-- What the sketches estimate.
SELECT ['store_month', 'store', 'month', 'total'][grouping(store_key, yr_num) + 1] AS group_level,
       store_key, yr_num, mnth_num, count(*) AS line_count,
       count(DISTINCT trans_id) AS receipts, count(DISTINCT prod_key) AS products_sold
FROM (${sales_with_weeks})
WHERE store_key IS NOT NULL AND yr_num IS NOT NULL
GROUP BY CUBE (store_key, (yr_num, mnth_num))
HAVING count(*) > 0
