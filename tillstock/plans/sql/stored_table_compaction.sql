-- Compaction leaves a week with fewer than twice the fewest files, so a small one with one file.
SELECT yr_num, wk_num, count(*) AS line_count,
       count(DISTINCT least(8, greatest(-1, floor((loaded_at::DATE - DATE '2020-10-01') / 14))))::INT
           AS batches,
       sum(sales_qty)::DOUBLE AS total_sales_qty, sum(sales_amt)::DOUBLE AS total_sales_amt,
       ceil(count(*) / 1000000)::INT AS data_files
FROM (${sales_with_weeks})
GROUP BY ALL
