-- Every metric joined on the key alone, which gives a row per combination of their rows.
WITH sold AS (${weekly_sales}),
closing AS (${end_of_week_stock}),
availability AS (${store_in_stock_percent}),
lows AS (${potential_low_stock_impact}),
cells AS (${total_low_stock_impact}),
sold_out AS (${no_stock_impact}),
supply AS (${weeks_on_hand_supply})
SELECT yr_num, wk_num, store_key, prod_key, sold.total_sales_qty, sold.total_sales_amt,
       keyed.avg_sales_price, held.inventory_on_hand_qty, ordered.inventory_on_order_qty,
       keyed.total_weekly_cost, store_in_stock_percent, lows.low_stock_flg,
       lows.potential_low_stock_impact, cells.total_low_stock_impact, no_stock_impact,
       other_lows.low_stock_instance, other_cells.no_stock_instances, weeks_on_hand_supply
FROM sold
LEFT JOIN sold keyed USING (yr_num, wk_num, store_key, prod_key)
LEFT JOIN closing held USING (yr_num, wk_num, store_key, prod_key)
LEFT JOIN closing ordered USING (yr_num, wk_num, store_key, prod_key)
LEFT JOIN availability USING (yr_num, wk_num, store_key, prod_key)
LEFT JOIN lows USING (yr_num, wk_num, store_key, prod_key)
LEFT JOIN cells USING (yr_num, wk_num, store_key, prod_key)
LEFT JOIN sold_out USING (yr_num, wk_num, store_key, prod_key)
LEFT JOIN lows other_lows USING (yr_num, wk_num, store_key, prod_key)
LEFT JOIN cells other_cells USING (yr_num, wk_num, store_key, prod_key)
LEFT JOIN supply USING (yr_num, wk_num, store_key, prod_key)
