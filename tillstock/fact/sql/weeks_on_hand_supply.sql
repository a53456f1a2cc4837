SELECT yr_num, wk_num, store_key, prod_key, inventory_on_hand_qty,
       inventory_on_hand_qty / nullif(count(*) * total_sales_qty, 0) AS weeks_on_hand_supply
FROM (${end_of_week_stock}) JOIN (${weekly_sales}) USING (yr_num, wk_num, store_key, prod_key)
GROUP BY yr_num, wk_num, store_key, prod_key, inventory_on_hand_qty, total_sales_qty
