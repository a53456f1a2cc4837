SELECT yr_num, wk_num, store_key, prod_key, sum(sales_cost)::DOUBLE AS goods_cost,
       count(*) AS line_count, count(*) - count(sales_cost) AS uncosted_lines
FROM (${sales_with_weeks})
GROUP BY ALL
