-- A full rebuild, beside the batch of each key's last row.
WITH arrivals AS (
    SELECT yr_num, wk_num, store_key, prod_key, loaded_at FROM (${sales_with_weeks})
    UNION ALL
    SELECT yr_num, wk_num, store_key, prod_key, loaded_at FROM (${stock_with_weeks})
    WHERE yr_num IS NOT NULL
), touched AS (
    SELECT [yr_num, wk_num, store_key, prod_key] AS fact_key, max(loaded_at) AS loaded_at
    FROM arrivals
    GROUP BY ALL
)
SELECT yr_num, wk_num, store_key, prod_key, total_sales_qty, total_sales_amt,
       inventory_on_hand_qty, no_stock_instances,
       CASE WHEN loaded_at < '2020-12-16' THEN 1 WHEN loaded_at < '2021-01-20' THEN 2 ELSE 3 END
           AS last_batch
FROM (${weekly_fact})
JOIN touched ON fact_key IS NOT DISTINCT FROM [yr_num, wk_num, store_key, prod_key]
