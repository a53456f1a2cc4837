SELECT 'fact' AS output_name, 20210201 AS run_date,
       count(DISTINCT [yr_num, wk_num, store_key, prod_key]) AS row_count,
       sum(sales_amt)::DOUBLE AS total_sales_amt
FROM (${sales_with_weeks})
WHERE trans_dt <= DATE '2021-02-01'
UNION ALL SELECT 'store', 20210201, count(*), NULL FROM stores
UNION ALL SELECT 'product', 20210201, count(*), NULL FROM products
UNION ALL SELECT 'calendar', 20210201, count(*), NULL FROM fiscal_calendar
