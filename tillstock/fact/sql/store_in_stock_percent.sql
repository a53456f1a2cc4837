SELECT yr_num, wk_num, store_key, prod_key,
       sum(out_of_stock_flg)::DOUBLE / 7 * 100 AS store_in_stock_percent
FROM (${stock_with_weeks})
GROUP BY ALL
