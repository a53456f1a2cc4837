SELECT trans_id, trans_dt, store_key, prod_key, s.sales_qty::DOUBLE AS sales_qty,
       sales_amt::DOUBLE AS sales_amt, i.inventory_on_hand_qty::DOUBLE AS inventory_on_hand_qty,
       (s.sales_qty - i.inventory_on_hand_qty)::DOUBLE AS shortfall_qty
FROM pos_sales s JOIN store_inventory i USING (store_key, prod_key)
WHERE cal_dt = trans_dt AND i.inventory_on_hand_qty < s.sales_qty
