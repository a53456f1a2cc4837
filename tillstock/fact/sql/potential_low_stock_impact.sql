SELECT yr_num, wk_num, store_key, prod_key, low_stock_flg,
       sum(if(low_stock_flg = 1, sales_amt - inventory_on_hand_qty, 0))::DOUBLE
           AS potential_low_stock_impact,
       low_stock_flg::BIGINT AS low_stock_instance
FROM (${same_day_pairs})
GROUP BY ALL
