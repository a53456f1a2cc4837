SELECT cal_dt, yr_num, wk_num, store_key, prod_key,
       inventory_on_hand_qty::DOUBLE AS inventory_on_hand_qty,
       inventory_on_order_qty::DOUBLE AS inventory_on_order_qty,
       out_of_stock_flg, waste_qty::DOUBLE AS waste_qty, promotion_flg, next_delivery_dt
FROM (${stock_with_weeks})
