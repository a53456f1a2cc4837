-- Every sale line with every stock row of its store, product and listed date.
SELECT yr_num, wk_num, s.store_key, s.prod_key, sales_amt, inventory_on_hand_qty, out_of_stock_flg,
       coalesce(inventory_on_hand_qty < sales_qty, FALSE)::INT AS low_stock_flg
FROM pos_sales s
JOIN store_inventory i
  ON i.store_key = s.store_key AND i.prod_key = s.prod_key AND i.cal_dt = s.trans_dt
JOIN fiscal_calendar c ON c.cal_dt = i.cal_dt
