SELECT yr_num, wk_num, store_key, prod_key, out_of_stock_flg,
       sum(if(out_of_stock_flg = 1, sales_amt, 0))::DOUBLE AS no_stock_impact
FROM (${same_day_pairs})
GROUP BY ALL
