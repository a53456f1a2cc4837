SELECT strftime(run, '%Y%m%d')::INT AS run_date, yr_num, wk_num,
       count(DISTINCT [store_key, prod_key]) AS fact_rows,
       sum(sales_qty)::DOUBLE AS total_sales_qty, sum(sales_amt)::DOUBLE AS total_sales_amt
FROM (${sales_with_weeks})
JOIN (VALUES (DATE '2020-11-30'), (DATE '2020-12-31'), (DATE '2021-02-01')) runs (run)
  ON trans_dt <= run
GROUP BY ALL
