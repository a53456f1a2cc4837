SELECT yr_num, wk_num, store_key, prod_key, cal_dt,
       inventory_on_hand_qty::DOUBLE AS inventory_on_hand_qty,
       inventory_on_order_qty::DOUBLE AS inventory_on_order_qty
FROM (${stock_with_weeks})
QUALIFY cal_dt = max(cal_dt) OVER (PARTITION BY yr_num, wk_num, store_key, prod_key)
