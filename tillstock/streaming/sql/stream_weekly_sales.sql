SELECT yr_num, wk_num, store_key, prod_key, count(*) AS line_count,
       sum(sales_qty)::DOUBLE AS total_sales_qty, sum(sales_amt)::DOUBLE AS total_sales_amt,
       sum(sales_amt) / nullif(sum(sales_qty), 0) AS avg_sales_price,
       (sum(sales_cost) + sum(ship_cost))::DOUBLE AS total_weekly_cost
FROM (${sales_with_weeks})
GROUP BY ALL
