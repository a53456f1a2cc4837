SELECT yr_num, wk_num, store_key, prod_key,
       sum(sales_qty)::DOUBLE AS total_sales_qty,
       sum(sales_amt)::DOUBLE AS total_sales_amt,
       total_sales_amt / nullif(total_sales_qty, 0) AS avg_sales_price,
       (sum(sales_cost) + sum(ship_cost))::DOUBLE AS total_weekly_cost
FROM (${sales_with_weeks})
GROUP BY yr_num, wk_num, store_key, prod_key
