-- One row per listed week, store and product: its last stock day, and the week's quantity sold.
SELECT yr_num, wk_num, store_key, prod_key, cal_dt AS stock_dt,
       on_hand::DOUBLE AS inventory_on_hand_qty, total_sales_qty
FROM (${stock_days})
JOIN fiscal_calendar USING (cal_dt)
LEFT JOIN (${weekly_sales}) USING (yr_num, wk_num, store_key, prod_key)
QUALIFY cal_dt = max(cal_dt) OVER (PARTITION BY yr_num, wk_num, store_key, prod_key)
