WITH winners AS (
    SELECT * FROM store_inventory
    QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY cal_dt, store_key, prod_key)
)
SELECT cal_dt, store_key, prod_key,
       max(inventory_on_hand_qty)::DOUBLE AS inventory_on_hand_qty,
       max(inventory_on_order_qty)::DOUBLE AS inventory_on_order_qty,
       max(out_of_stock_flg) AS out_of_stock_flg, max(waste_qty)::DOUBLE AS waste_qty,
       max(promotion_flg) AS promotion_flg, max(next_delivery_dt) AS next_delivery_dt, loaded_at
FROM winners
GROUP BY ALL
