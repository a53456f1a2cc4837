SELECT trans_id, prod_key, store_key, trans_dt, yr_num, wk_num, trans_time,
       sales_qty::DOUBLE AS sales_qty, sales_price::DOUBLE AS sales_price,
       sales_amt::DOUBLE AS sales_amt, discount::DOUBLE AS discount,
       sales_cost::DOUBLE AS sales_cost, sales_mgrn::DOUBLE AS sales_mgrn,
       ship_cost::DOUBLE AS ship_cost
FROM (${sales_with_weeks})
