-- One row per store, product and date, with each column's greatest value.
SELECT store_key, prod_key, cal_dt,
       max(inventory_on_hand_qty) AS on_hand, max(inventory_on_order_qty) AS on_order,
       max(out_of_stock_flg) AS flag, max(waste_qty) AS waste,
       max(promotion_flg) AS promotion, max(next_delivery_dt) AS next_delivery_dt
FROM store_inventory
GROUP BY ALL
